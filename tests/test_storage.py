"""Tests for table sources, scratch storage and KeyedTable."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from tests.small_study import make_small_tables
from tests.support import write_tables
from visitrisk.errors import InputError
from visitrisk.jobs.schema_check import find_schema_errors
from visitrisk.plans import cohort, matrix, modelling, windows
from visitrisk.sources import keyed_table
from visitrisk.sources.keyed_table import KeyedTable
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.schemas import TABLE_SCHEMAS
from visitrisk.sources.scratch import create_scratch_folder
from visitrisk.sources.tables import CatalogSource, FolderSource, JdbcSource


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"])


def pairs(spark, **values_by_key):
    return create_literal_df(spark, values_by_key.items(), "key string, value int")


def drop_table_column(folder, table_name, column):
    path = f"{write_tables(folder, **make_small_tables())}/{table_name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    return str(folder)


def test_upsert_keeps_latest_values_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_FOLDERS", 3)
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 3}, {}, {"b": None}]
    ):
        table.upsert(pairs(spark, **updates), version)
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(table.last_commit()["folders"]) <= 3


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_FOLDERS", 3)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"), 0)
    (base_folder,) = table.last_commit()["folders"]
    for version in range(1, 7):
        table.upsert(pairs(spark, **{"7": version, str(-version): 1}), version)
    assert table.last_commit()["folders"][0] == base_folder
    assert table.read().agg(count("*"), F.sum("value")).first() == (20_006, 12)


def test_upsert_ignores_already_committed_version(spark, table):
    table.upsert(pairs(spark, a=1), 0, source="first")
    table.upsert(pairs(spark, a=2), 0, source="second")
    assert (table.read().collect(), table.last_commit()["notes"]) == (
        [("a", 1)],
        {"source": "first"},
    )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    table.upsert(pairs(spark, a=1), 0)
    failing_df = (
        pairs(spark, a=2)
        .repartition(2)
        .withColumn("value", raise_error("stopped").cast("int"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, 1)
    (tmp_path / "commits" / f"{1:012}.json").write_text('{"version": 1, "fol')
    assert table.read().collect() == [("a", 1)]
    table.upsert(pairs(spark, a=2), 1)
    assert table.read().collect() == [("a", 2)]


def test_reading_uncommitted_table_raises(table):
    with pytest.raises(InputError, match="No table has been committed"):
        table.read()


def test_scratch_folders_are_created_in_checkpoint_dir(spark):
    first_folder = create_scratch_folder(spark, "test")
    second_folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_folder != second_folder and Path(first_folder).parent == Path(
        checkpoint_dir
    )


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    fake_context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_folder(fake_spark, "test")).parents[1] == tmp_path


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (modelling.bundle_reload_scoring, "site_matrix", "cond_05"),
        (
            lambda spark, folder: FolderSource(spark, folder).stream("site_matrix"),
            "site_matrix",
            "cond_05",
        ),
        (matrix.database_to_matrix, "drug_map", "pred_vars_1"),
        (cohort.cohort_visits, "person", "year_of_birth"),
    ],
)
def test_missing_required_column_raises(spark, tmp_path, query, table, column):
    with pytest.raises(InputError, match=f"{table} lacks the columns {column}"):
        query(spark, drop_table_column(tmp_path, table, column))


def test_missing_optional_column_fails_only_queries_that_use_it(spark, tmp_path):
    folder = drop_table_column(tmp_path, "death", "death_date")
    assert windows.outcome_within_year(spark, folder).count() == 4
    with pytest.raises(AnalysisException, match="death_date"):
        windows.outcome_own_dates(spark, folder)


@pytest.mark.parametrize("open_table", [FolderSource.read, FolderSource.stream])
def test_missing_table_raises_for_batch_and_streaming_reads(
    spark, tmp_path, open_table
):
    with pytest.raises(InputError, match="observation is missing"):
        open_table(FolderSource(spark, str(tmp_path)), "observation")


def test_catalog_source_enforces_declared_schema(spark):
    spark.sql("CREATE DATABASE clinic")
    person_df = spark.sql(
        "SELECT 1 AS person_id, '1970' AS year_of_birth, 2 AS gender_concept_id, 'x' AS extra"
    )
    person_df.write.saveAsTable("clinic.person")
    person_df.write.saveAsTable("clinic.visit_occurrence")
    source = CatalogSource(spark, "clinic")
    assert source.read("person").collect() == [(1, 2, 1970)]
    with pytest.raises(
        InputError, match="visit_occurrence lacks the columns visit_occurrence_id, "
    ):
        source.read("visit_occurrence")
    assert find_schema_errors(source)[3:5] == [
        "column visit_occurrence.visit_end_date is missing",
        "table condition_occurrence is missing",
    ]


def test_jdbc_reads_are_partitioned_by_id_range(spark):
    """Use a stub JDBC reader and dummy credentials instead of a real database."""
    jdbc_calls = []

    def fake_jdbc(url, relation, **options):
        jdbc_calls.append((relation, options))
        columns = ", ".join(
            f"5 AS {name.upper()}"
            for name in TABLE_SCHEMAS["observation"]
            if "date" not in name
        )
        return spark.sql("SELECT 5, 90" if "min(" in relation else f"SELECT {columns}")

    fake_spark = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    source = JdbcSource(
        fake_spark, "jdbc:postgresql://host/db", "cdm", {"password": "made-up"}, 4
    )
    assert source.read("observation").first().observation_id == 5
    relation, options = jdbc_calls[-1]
    assert (relation, options.pop("properties")["password"]) == (
        "cdm.observation",
        "made-up",
    )
    assert options == {
        "column": "observation_id",
        "lowerBound": 5,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert "made-up" not in repr(source)
