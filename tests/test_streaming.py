"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, settings
from visitrisk.errors import InputError
from visitrisk.plans import export_sql, inputs, streams_sql
from visitrisk.sources.tables import FolderSource
from visitrisk.streaming.clinical import (
    CohortEnrolment,
    ConditionProfiles,
    MonthlyCases,
    OutcomeLabels,
)
from visitrisk.streaming.exports import ExportIngest, RepeatEvents
from visitrisk.streaming.risk import DecileMonitor, ForestScoring

NUM_BATCHES = 3


class MicroBatchFeeder:
    """Feed tables to a streaming job in randomly ordered micro-batches, restarting it for each batch."""

    def __init__(self, spark, data_dir, work_dir):
        self.fixed = FolderSource(spark, data_dir)
        self.output = f"{work_dir}/output"
        self._inbox = FolderSource(spark, f"{work_dir}/inbox")

    def run(self, start_query, *table_names):
        for batch_id in range(NUM_BATCHES):
            for table_name in table_names:
                self._deliver(table_name, batch_id)
            start_query(*map(self._inbox.stream, table_names)).awaitTermination()
            if batch_id == 1:
                self._forget_commit(batch_id)

    def _deliver(self, table_name, batch_id):
        source_table = pq.read_table(self.fixed.path(table_name))
        row_indices = np.random.default_rng(0).permutation(len(source_table))[
            batch_id::NUM_BATCHES
        ]
        Path(self._inbox.path(table_name)).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            source_table.take(row_indices),
            f"{self._inbox.path(table_name)}/{batch_id}.parquet",
        )

    def _forget_commit(self, batch_id):
        """Delete the batch's checkpoint commit to simulate a crash just after its output was written."""
        commits_dir = Path(self.output, "checkpoint", "commits")
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)

    def expected(self, statement):
        return run_sql(statement, self.fixed.folder)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield MicroBatchFeeder(spark, awkward_dir, tmp_path)


def test_export_ingest(spark, feed):
    job = ExportIngest(spark, feed.output)
    feed.run(job.start, "extraction")
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_EXTRACTION_INGEST))
    assert_same_rows(job.typed_rows(), feed.expected(export_sql.EXTRACTION_TYPED_ROWS))
    assert_same_rows(job.quarantine(), feed.expected(export_sql.EXTRACTION_QUARANTINE))


def test_repeat_events(spark, feed):
    job = RepeatEvents(spark, feed.output)
    feed.run(job.start, "extraction")
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_REPEAT_EVENTS))


def test_cohort_enrolment(spark, feed):
    job = CohortEnrolment(spark, feed.output)
    static_dfs = [*map(feed.fixed.read, ("person", "concept"))]
    feed.run(
        lambda *streams: job.start(*streams, *static_dfs),
        "visit_occurrence",
        "observation",
    )
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_COHORT_VISITS))


def test_condition_profiles(spark, feed):
    job = ConditionProfiles(spark, feed.output)
    condition_map_df = feed.fixed.read("condition_map")
    feed.run(
        lambda diagnoses_df: job.start(diagnoses_df, condition_map_df),
        "condition_occurrence",
    )
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_CONDITION_PROFILE))


def test_outcome_labels(spark, feed):
    job = OutcomeLabels(spark, feed.output)
    history = inputs.history(spark, feed.fixed.folder)
    feed.run(
        lambda diagnoses_df: job.start(diagnoses_df, history), "condition_occurrence"
    )
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_OUTCOME_LABELS))


def test_monthly_cases(spark, feed):
    job = MonthlyCases(spark, feed.output)
    feed.run(job.start, "observation")
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_MONTHLY_CASES))


def test_decile_monitor_does_not_overwrite_frozen_cuts(spark, feed):
    job = DecileMonitor(spark, feed.output)
    baseline_df = feed.fixed.read("site_matrix")
    with pytest.raises(InputError, match="freeze them first"):
        job.start(feed.fixed.stream("site_matrix"))
    job.freeze_cuts(baseline_df)
    job.freeze_cuts(baseline_df.where("screen_risk > 0.5"))
    feed.run(job.start, "site_matrix")
    assert_same_rows(job.read(), feed.expected(streams_sql.STREAM_DECILE_MONITOR))
