"""Build the study matrix: one row per cohort visit, with its predictors and outcome.

History is first aggregated to one row per patient and day, with that day's drugs and conditions as
bitsets. The matrix keeps this encoding; the list, dense and sparse formats are derived only at the
end, so wide rows are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from visitrisk.catalogue import OUTCOME, VISIT_COLUMN, Catalogue
from visitrisk.errors import InputError
from visitrisk.functions.codes import code_key
from visitrisk.functions.dates import follow_up_window, lookback_window
from visitrisk.functions.demographics import age_at_visit, male_flag
from visitrisk.functions.flag_sets import FlagSet
from visitrisk.operators.history import History
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.lookups import (
    build_catalogue,
    get_dispensings_with_atc,
    build_flags_by_key,
    with_condition_flags,
    with_drug_flags,
)
from visitrisk.operators.time_windows import aggregate_days_in_windows
from visitrisk.session import run_concurrently
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.tables import ClinicalTables
from visitrisk.study import Study

MATRIX_KEY = ("visit_id", "observation")


def build_flag_sets(catalogue: Catalogue) -> tuple[FlagSet, FlagSet]:
    """Return the bitsets that encode a matrix row's drugs and conditions."""
    return FlagSet("drugs", catalogue.drugs), FlagSet(
        "conditions", catalogue.conditions
    )


@dataclass(frozen=True)
class Matrix:
    """A study matrix with flags stored as bitsets; ``ids`` are the columns that identify a visit."""

    rows: DataFrame
    catalogue: Catalogue
    ids: tuple[str, ...]

    def as_lists(self) -> DataFrame:
        """Return the rows with their ids, and ``drugs`` and ``conditions`` as arrays of active flag names."""
        return self.rows.select(*self._list_form())

    def as_dense(self) -> DataFrame:
        """Return one column per predictor followed by the outcome, without ids."""
        flag_exprs = [
            expr
            for flag_set in build_flag_sets(self.catalogue)
            for expr in flag_set.cells()
        ]
        dense_df = self.rows.selectExpr(*self.catalogue.generic, *flag_exprs, OUTCOME)
        return dense_df.toDF(*self.catalogue.matrix_schema)

    def as_inputs(self, catalogue: Catalogue) -> DataFrame:
        """Return the dense format for a model's catalogue, plus ``row_id`` and the list format in ``VISIT_COLUMN``.

        Predictors are matched by kind and name. A predictor missing from this matrix raises
        ``InputError``, since it would otherwise be treated as absent in every visit.
        """
        predictor_exprs = {("generic", name): name for name in self.catalogue.generic}
        for flag_set in build_flag_sets(self.catalogue):
            predictor_exprs |= {
                (flag_set.prefix, name): expr
                for name, expr in zip(flag_set.names, flag_set.cells())
            }
        if missing := [
            name
            for kind, name, _ in catalogue.predictors
            if (kind, name) not in predictor_exprs
        ]:
            raise InputError(
                f"The mappings lack the model's predictors {', '.join(missing)}"
            )
        model_exprs = [
            predictor_exprs[kind, name] for kind, name, _ in catalogue.predictors
        ]
        df = self.rows.withColumns(
            {"row_id": xxhash64(*MATRIX_KEY), VISIT_COLUMN: struct(*self._list_form())}
        )
        return df.selectExpr("row_id", VISIT_COLUMN, *model_exprs, OUTCOME).toDF(
            "row_id", VISIT_COLUMN, *catalogue.matrix_schema
        )

    def as_sparse(self) -> DataFrame:
        """Return each row's non-zero predictors as parallel arrays of catalogue indices and values."""
        generic = self.catalogue.generic
        drugs, conditions = build_flag_sets(self.catalogue)
        flag_indices = concat(
            drugs.positions(len(generic)),
            conditions.positions(len(generic) + len(drugs.names)),
        )
        generic_indices = [
            when(col(name) != 0, index) for index, name in enumerate(generic)
        ]
        generic_values = [when(col(name) != 0, col(name)) for name in generic]
        flag_values = array_repeat(lit(1).cast("bigint"), size("flagged"))
        return self.rows.withColumn("flagged", flag_indices).select(
            *MATRIX_KEY,
            lit(len(self.catalogue)).alias("size"),
            concat(array_compact(array(*generic_indices)), "flagged").alias("indices"),
            concat(array_compact(array(*generic_values)), flag_values).alias("cells"),
            OUTCOME,
        )

    def _list_form(self) -> list[Column | str]:
        flag_arrays = [
            flag_set.members().alias(flag_set.prefix)
            for flag_set in build_flag_sets(self.catalogue)
        ]
        return [*self.ids, *self.catalogue.generic, *flag_arrays, OUTCOME]


def with_visit_features(
    visits_df: DataFrame,
    daily_df: DataFrame,
    flag_sets: Sequence[FlagSet],
    study: Study,
) -> DataFrame:
    """Add the predictors and outcome to ``visits_df``; a visit without history gets zeros.

    ``daily_df`` has one row per patient and ``fact_date``, with ``is_event``, ``is_outcome`` and the
    ``flag_sets`` columns. ``has_history`` indicates whether a visit's lookback contains any such row.
    """
    windows = [
        lookback_window("visit_start_date", study.lookback_months),
        follow_up_window("visit_end_date", study.follow_up_months),
    ]
    in_lookback = "window = 0"
    in_follow_up = "window = 1"
    measures = [
        F.expr(f"bool_or({in_lookback}) AS has_history"),
        F.expr(
            f"count_if({in_lookback} AND is_event AND fact_date < visit_start_date) AS events"
        ),
        F.expr(f"bool_or({in_follow_up} AND is_outcome) AS outcome"),
        *[expr for flag_set in flag_sets for expr in flag_set.union(where=in_lookback)],
    ]
    anchor = ["visit_start_date", "visit_end_date"]
    return aggregate_days_in_windows(
        visits_df, daily_df, anchor=anchor, windows=windows, measures=measures
    ).withColumns(
        {
            "sex": male_flag("gender"),
            "age": age_at_visit("visit_start_date"),
            "events": coalesce("events", lit(0)),
            "outcome": coalesce("outcome", lit(False)).cast("smallint"),
        }
    )


def build_database_matrix(
    tables: ClinicalTables, mappings: Mappings, study: Study = Study()
) -> Matrix:
    """Build the matrix from the clinical database in a single pass over the diagnoses.

    All of a patient's drugs apply on every diagnosis date, so they are not dated individually: a
    visit gets all of them if its lookback contains any diagnosis, and none otherwise.
    """
    history, catalogue = run_concurrently(
        mappings.drug_map.sparkSession,
        lambda: History.of_cohort(tables, study),
        lambda: build_catalogue(mappings),
    )
    drugs, conditions = build_flag_sets(catalogue)
    daily_df = _aggregate_diagnosis_days(history, mappings.condition_map, conditions)
    visits_df = with_visit_features(history.cohort, daily_df, [conditions], study)
    patient_drugs_df = (
        with_drug_flags(get_dispensings_with_atc(tables), mappings.drug_map, drugs)
        .dropna(how="all", subset=drugs.columns)
        .groupBy("person_id")
        .agg(*drugs.union())
    )
    matrix_df = lookup_join(
        visits_df, patient_drugs_df, ["person_id"], "left"
    ).withColumns(
        {column: F.expr(f"if(has_history, {column}, 0)") for column in drugs.columns}
    )
    return Matrix(matrix_df, catalogue, ids=(*MATRIX_KEY, "person_id"))


def _aggregate_diagnosis_days(
    history: History, condition_map_df: DataFrame, conditions: FlagSet
) -> DataFrame:
    """Aggregate diagnoses and their visits' observations to one row per patient and diagnosis date."""
    observed = FlagSet("observed", conditions.names)
    text_col = "observation_source_value"
    findings_df = (
        with_condition_flags(
            history.tables.observation, text_col, condition_map_df, observed
        )
        .where(history.study.is_case(text_col) | (observed.size() > 0))
        .groupBy(col("visit_occurrence_id").alias("visit_id"))
        .agg(
            bool_or(history.study.is_case(text_col)).alias("labelled"),
            *observed.union(),
        )
    )
    # Carry a short key through the joins instead of the coded text, which can be very long.
    keyed_df = history.tables.condition_occurrence.withColumn(
        "code_key", code_key("condition_source_value")
    )
    history = replace(
        history, tables=history.tables.replacing(condition_occurrence=keyed_df)
    )
    diagnoses_df = history.dated_diagnoses(
        per_visit=findings_df, per_patient=history.suicides()
    )
    return (
        lookup_join(
            diagnoses_df,
            build_flags_by_key(condition_map_df, conditions),
            ["code_key"],
            "left",
        )
        .groupBy("person_id", "fact_date")
        .agg(
            bool_or(history.is_event()).alias("is_event"),
            F.expr("bool_or(labelled OR suicide) AS is_outcome"),
            *conditions.union(observed),
        )
    )
