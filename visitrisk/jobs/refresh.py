"""Incremental refresh of a persisted study matrix from the nightly loads."""

import logging
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from visitrisk.errors import InputError
from visitrisk.jobs.schema_check import require_columns
from visitrisk.operators.conformance import COLUMNS_READ
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.matrix import MATRIX_KEY, build_database_matrix
from visitrisk.sources.keyed_table import KeyedTable
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import CLINICAL_SCHEMAS
from visitrisk.sources.scratch import materialize
from visitrisk.sources.tables import ClinicalTables, TableSource
from visitrisk.study import Study

INCREMENTAL_TABLES = tuple(
    table for table, columns in CLINICAL_SCHEMAS.items() if "loaded_at" in columns
)
_REQUIRED_COLUMNS = COLUMNS_READ | {
    name: (*COLUMNS_READ[name], "loaded_at") for name in INCREMENTAL_TABLES
}

logger = logging.getLogger(__name__)


class MatrixStore:
    """A persisted study matrix in list form, keyed by visit and case label.

    Loads are append-only, so matrix rows are inserted or updated but never deleted. Each refresh
    commits its rows and watermarks atomically; an interrupted refresh leaves the store unchanged.
    ``person`` and ``concept`` have no load timestamp, so corrections to them require a new store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, MATRIX_KEY)

    def newest_loads(self) -> dict[str, datetime]:
        """Return the committed high watermark of each table, omitting tables with no loads."""
        commit = self._table.last_commit()
        watermarks = commit["notes"]["newest_loads"] if commit else {}
        return {table: datetime.fromisoformat(ts) for table, ts in watermarks.items()}

    def read(self, changes_since: int | None = None) -> DataFrame:
        """Read the current matrix.

        If ``changes_since`` is a version returned by :meth:`refresh`, add a ``change`` column that
        marks each row as ``inserted``, ``updated`` or ``unchanged`` since that version.
        """
        df = self._table.read()
        if changes_since is not None:
            change_type = (
                when(col("inserted_in") > changes_since, "inserted")
                .when(col("updated_in") > changes_since, "updated")
                .otherwise("unchanged")
            )
            df = df.withColumn("change", change_type)
        return df.drop("inserted_in", "updated_in")

    def refresh(
        self,
        source: TableSource,
        mappings: Mappings,
        study: Study = Study(),
        loaded_before: datetime | None = None,
    ) -> int:
        """Ingest the rows loaded before ``loaded_before`` (default: all) and return the store version.

        The tables in a load share a timestamp but arrive one at a time, so each table has its own
        watermark and rows at the watermark are reprocessed. Only potentially affected patients are
        recomputed, and only their new or changed rows are upserted.
        """
        require_columns(source, _REQUIRED_COLUMNS)
        tables = ClinicalTables.read(source)
        commit = self._table.last_commit()
        watermarks = self.newest_loads()
        fingerprint = repr((mappings.fingerprint(), study))
        if commit and commit["notes"]["basis"] != fingerprint:
            raise InputError(
                "The store was built with other mappings or another study; start anew"
            )
        if loaded_before:
            if any(ts >= loaded_before.astimezone(UTC) for ts in watermarks.values()):
                logger.info("The store already holds loads from %s on", loaded_before)
                return commit["version"]
            tables = _filter_tables(
                tables,
                dict.fromkeys(
                    INCREMENTAL_TABLES, col("loaded_at") < lit(loaded_before)
                ),
            )

        new_watermarks = _get_high_watermarks(tables)
        version = commit["version"] + 1 if commit else 0
        if commit:
            delta = _filter_tables(
                tables,
                {
                    table: col("loaded_at") >= lit(ts)
                    for table, ts in watermarks.items()
                },
            )
            affected_tables = filter_to_patients(
                tables, _find_affected_patients(tables, delta)
            )
            changes = self._differing(
                build_database_matrix(affected_tables, mappings, study).as_lists()
            )
        else:
            changes = (
                build_database_matrix(tables, mappings, study)
                .as_lists()
                .withColumn("inserted_in", lit(None))
            )
        version_columns = {
            "inserted_in": coalesce("inserted_in", lit(version)),
            "updated_in": lit(version),
        }
        self._table.upsert(
            changes.withColumns(version_columns),
            version,
            newest_loads=new_watermarks,
            basis=fingerprint,
        )
        logger.info(
            "Version %d of the store holds the loads up to %s", version, new_watermarks
        )
        return version

    def _differing(self, matrix: DataFrame) -> DataFrame:
        """Return the new or changed rows of ``matrix``, with their stored ``inserted_in`` version."""
        values = struct(*matrix.drop(*MATRIX_KEY).columns)
        stored = self._table.read().select(
            *MATRIX_KEY, "inserted_in", values.alias("stored")
        )
        return (
            matrix.join(stored, list(MATRIX_KEY), "left")
            .where(~values.eqNullSafe(col("stored")))
            .select(*matrix.columns, "inserted_in")
        )


def filter_to_patients(tables: ClinicalTables, patients: DataFrame) -> ClinicalTables:
    """Filter the tables to the records needed to compute the given patients' matrix rows.

    Keeps the patients' own records and visits, the visits their diagnoses reference, and all
    observations at those visits. Downstream aggregations then skip unrelated records.
    """
    patients, visit_key = materialize(patients, "patients"), "visit_occurrence_id"

    def filter_by_patient(df: DataFrame) -> DataFrame:
        return lookup_join(df, patients, ["person_id"], "left_semi")

    diagnoses = materialize(filter_by_patient(tables.condition_occurrence), "diagnoses")
    visit_ids = diagnoses.select(visit_key).union(
        filter_by_patient(tables.visit_occurrence).select(visit_key)
    )
    visits = materialize(visit_ids.distinct(), "visits")
    return tables.replacing(
        person=filter_by_patient(tables.person),
        condition_occurrence=diagnoses,
        drug_exposure=filter_by_patient(tables.drug_exposure),
        death=filter_by_patient(tables.death),
        visit_occurrence=tables.visit_occurrence.join(visits, visit_key, "left_semi"),
        observation=lookup_join(tables.observation, visits, [visit_key], "left_semi"),
    )


def _filter_tables(
    tables: ClinicalTables, filters: dict[str, Column]
) -> ClinicalTables:
    return tables.replacing(
        **{
            name: getattr(tables, name).where(predicate)
            for name, predicate in filters.items()
        }
    )


def _get_high_watermarks(tables: ClinicalTables) -> dict[str, str]:
    load_times = [
        getattr(tables, name).select(lit(name).alias("name"), "loaded_at")
        for name in INCREMENTAL_TABLES
    ]
    watermarks = (
        reduce(DataFrame.union, load_times)
        .dropna()
        .groupBy("name")
        .agg(unix_micros(F.max("loaded_at")))
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return {
        name: (epoch + timedelta(microseconds=micros)).isoformat()
        for name, micros in watermarks.collect()
    }


def _find_affected_patients(tables: ClinicalTables, delta: ClinicalTables) -> DataFrame:
    """Return the patients with a new record, a changed visit, or a diagnosis at a changed visit.

    Matching on visits is needed because a diagnosis or observation may reference another patient's visit.
    """
    visit_key = "visit_occurrence_id"
    visit_ids = delta.visit_occurrence.select(visit_key).union(
        delta.observation.select(visit_key)
    )
    changed_visits = materialize(visit_ids.distinct(), "visits")
    affected_dfs = [
        delta.condition_occurrence,
        delta.drug_exposure,
        delta.death,
        tables.visit_occurrence.join(changed_visits, visit_key, "left_semi"),
        lookup_join(
            tables.condition_occurrence, changed_visits, [visit_key], "left_semi"
        ),
    ]
    return reduce(
        DataFrame.union, [df.select("person_id") for df in affected_dfs]
    ).distinct()
