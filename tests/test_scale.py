"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    expr,
    size,
    spark_partition_id,
    xxhash64,
)

from tests.support import assert_same_rows, run_sql, settings
from visitrisk.functions.dates import lookback_window
from visitrisk.operators.follow_up import (
    OutcomeEvidence,
    get_outcome_confirmation_times,
)
from visitrisk.operators.joins import salted_join, lookup_join
from visitrisk.operators.matrix import build_database_matrix
from visitrisk.operators.partitions import repartition_small_input
from visitrisk.operators.time_windows import (
    aggregate_days_in_windows,
    aggregate_facts_in_window,
)
from visitrisk.plans import (
    cohort,
    history,
    inputs,
    matrix,
    matrix_sql,
    modelling,
    risk,
    windows,
)
from visitrisk.sources import scratch

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Mimic adaptive query execution (AQE) on a cluster, with size thresholds scaled down for the test data.
SMALL_CLUSTER_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark):
    """Return a DataFrame of 60,000 rows, a third of which have key 0."""
    return spark.range(0, 60_000, 1, 20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    lookup_df = (
        spark.range(60_000)
        .groupBy(expr("id % 60000 AS key"))
        .agg(count("*").alias("n"))
    )

    def count_hot_key_rows_and_tasks(joined_df):
        by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
        return min(
            by_key.agg(F.sum("n"), size(collect_set("task")), F.max("text")).collect()
        )[1:3]

    with settings(spark, SMALL_CLUSTER_CONF):
        assert count_hot_key_rows_and_tasks(
            make_skewed_df(spark).join(lookup_df, "key")
        ) == (20_000, 1)
        row_count, task_count = count_hot_key_rows_and_tasks(
            lookup_join(make_skewed_df(spark), lookup_df, ["key"])
        )
    assert row_count == 20_000 and task_count >= 10


def test_salted_join_distributes_skewed_key_and_matches_left_join(spark):
    left_df = make_skewed_df(spark)
    right_df = spark.range(60).selectExpr(
        "greatest(id - 49, 0) AS key", "id AS partner"
    )
    with settings(spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            left_df, right_df, "key", key_usage=left_df, rows_per_slice=200
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
    checksum_exprs = [count("*"), bit_xor(xxhash64("key", "text", "partner"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key", "left").agg(*checksum_exprs).first()
    )


def test_window_block_joins_are_never_broadcast(spark, capsys):
    date_expr = "date_from_unix_date(int(id % 3000))"
    visits_df = spark.range(1000).selectExpr("id AS person_id", f"{date_expr} AS start")
    facts_df = spark.range(10**8).selectExpr(
        "id div 3000 AS person_id", f"{date_expr} AS fact_date"
    )
    window = lookback_window("start", 12)
    measures = [count("*").alias("n")]
    for aggregated_df in (
        aggregate_days_in_windows(
            visits_df, facts_df, anchor=["start"], windows=[window], measures=measures
        ),
        aggregate_facts_in_window(
            visits_df, facts_df, anchor="start", window=window, measures=measures
        ),
    ):
        aggregated_df.explain()
        assert re.findall(
            r"(\w+Join) \[person_id#\w+, block#", capsys.readouterr().out
        ) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "query",
    [
        matrix.database_to_matrix,
        matrix.matrix_column_sums,
        matrix.matrix_sparse_vectors,
        modelling.new_visit_risk_scores,
        matrix.partner_protocol_release,
    ],
)
def test_matrix_jobs_use_sort_merge_join_for_window_blocks(
    spark, awkward_dir, capsys, monkeypatch, query
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    query(spark, awkward_dir).explain()
    join_strategies = re.findall(
        r"(\w+Join) \[person_id#\w+, block#", "".join(plans) + capsys.readouterr().out
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_matrix_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir):
    tables = inputs.read_clinical_tables(spark, awkward_dir)
    mappings = inputs.read_mappings(spark, awkward_dir)
    with settings(spark, NO_BROADCAST_CONF):
        matrix_df = build_database_matrix(tables, mappings).as_lists()
        assert_same_rows(matrix_df, run_sql(matrix_sql.DATABASE_TO_MATRIX, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        cohort.washout_index_visits,
        history.patient_history,
        windows.prevalence_by_lookback,
        matrix.matrix_wide_table,
        risk.site_high_risk_deciles,
    ],
)
def test_plan_has_no_cartesian_product_or_forced_broadcast(
    spark, awkward_dir, capsys, query
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast",
            get_query_plan(query(spark, awkward_dir), capsys),
        )


def test_matrix_scans_diagnoses_once_with_column_pruning_and_no_python_udfs(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(matrix.matrix_wide_table(spark, awkward_dir), capsys)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert sum("condition_source_value" in schema for schema in read_schemas) == 1
    assert not any(
        "value_as_string" in schema or "loaded_at" in schema for schema in read_schemas
    )
    assert not re.search("Python|Arrow", plan)


def test_cohort_filters_are_pushed_down(spark, awkward_dir, capsys):
    plan = get_query_plan(cohort.cohort_visits(spark, awkward_dir), capsys)
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert "EqualTo(visit_concept_id,9203)" in pushed_filters
    assert "GreaterThanOrEqual(visit_end_date,2014-01-01)" in pushed_filters
    assert "In(observation_source_value" in pushed_filters


def test_forest_scoring_uses_no_python_udfs(spark, small_dir, capsys):
    assert not re.search(
        "Python|Arrow",
        get_query_plan(modelling.forest_scores(spark, small_dir), capsys),
    )


def test_patient_history_scans_diagnoses_once(spark, awkward_dir, capsys, monkeypatch):
    plans, write_table = [], scratch.write_table

    def capture_plan_and_write(df, path):
        plans.append(get_query_plan(df, capsys))
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", capture_plan_and_write)
    with settings(spark, NO_BROADCAST_CONF):
        plans.append(
            get_query_plan(history.patient_history(spark, awkward_dir), capsys)
        )
    assert len(re.findall("ReadSchema: .*condition_source_value", "".join(plans))) == 1
    assert (
        len(re.findall("Location: .*condition_occurrence.parquet", "".join(plans))) == 1
    )


def test_diagnosis_batch_joins_only_its_patients_and_materialized_lookups(
    spark, small_dir
):
    full_history = inputs.history(spark, small_dir)
    batch_df = scratch.materialize(
        full_history.tables.condition_occurrence.where("person_id = 1"), "batch"
    )
    confirmed_df = get_outcome_confirmation_times(
        OutcomeEvidence.store(full_history).history_of(batch_df)
    )
    assert sorted(row.visit_id for row in confirmed_df.collect()) == [10, 11, 12]
    assert not any(small_dir in path for path in confirmed_df.inputFiles())


def test_repartitions_only_inputs_known_to_be_small(spark, small_dir):
    small_df = inputs.table(spark, small_dir, "person")
    assert (
        repartition_small_input(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    large_range_df = spark.range(10**12)
    unknown_size_df = spark.createDataFrame([(1,)])
    assert repartition_small_input(large_range_df) is large_range_df
    assert repartition_small_input(unknown_size_df) is unknown_size_df
