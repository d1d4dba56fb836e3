"""Streaming jobs for raw hospital export lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    get,
    least,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitrisk.functions.arrays import collect_sorted_set
from visitrisk.functions.dates import lookback_window
from visitrisk.operators.export import (
    parse_event_rows,
    parse_lines,
    typed_rows,
    unreadable_lines,
)
from visitrisk.session import run_concurrently
from visitrisk.sources.export_files import with_line_numbers
from visitrisk.sources.keyed_table import KeyedTable
from visitrisk.streaming.runner import append_batch, read_batches, start_foreach_batch
from visitrisk.study import Study

_STATUSES = ("skipped", "good", "bad")


class ExportIngest:
    """Appends valid lines to ``typed_rows/`` and malformed ones to ``quarantine/``, with per-file counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(lines, self._folder, self._write, interval)

    def typed_rows(self) -> DataFrame:
        return read_batches(self._spark, f"{self._folder}/typed_rows")

    def quarantine(self) -> DataFrame:
        return read_batches(self._spark, f"{self._folder}/quarantine")

    def read(self) -> DataFrame:
        """Return each file's total line count, counts by parse status and latest visit end date."""
        return (
            read_batches(self._spark, f"{self._folder}/tallies")
            .groupBy("file_name")
            .agg(
                *[F.sum(column).alias(column) for column in ("lines", *_STATUSES)],
                F.max("last_visit_end").alias("last_visit_end"),
            )
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(with_line_numbers(batch_df))
        status = col("status")
        tables = {
            "typed_rows": typed_rows(parsed),
            "quarantine": unreadable_lines(parsed),
            "tallies": parsed.groupBy("file_name").agg(
                count("*").alias("lines"),
                *[count_if(status == name).alias(name) for name in _STATUSES],
                F.max(when(status == "good", col("visit_end_date"))).alias(
                    "last_visit_end"
                ),
            ),
        }
        write_tasks = [
            partial(append_batch, tables[name], f"{self._folder}/{name}", batch_id)
            for name in tables
        ]
        parsed.persist()
        try:
            run_concurrently(parsed.sparkSession, *write_tasks)
        finally:
            parsed.unpersist()


class RepeatEvents:
    """Tracks each patient's emergency self-harm dates and counts prior events in the lookback window.

    State is one set of event dates per patient, so it is bounded by calendar days, not input volume.
    A late-arriving date rewrites that patient's rows, which corrects the subsequent events.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = Study()):
        self._folder = folder
        self._study = study
        self._table = KeyedTable(spark, f"{folder}/events", ["person_id", "event_date"])

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        timelines = (
            parse_event_rows(lines, self._study)
            .dropna(subset=["person_id", "condition_start_date"])
            .groupBy("person_id")
            .agg(collect_sorted_set("condition_start_date").alias("dates"))
        )
        return start_foreach_batch(
            self._events(timelines), self._folder, self._table.upsert, interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _events(self, timelines: DataFrame) -> DataFrame:
        # Dates are distinct and sorted, so the lookback window spans at most 31 elements per month.
        lookback_months = self._study.lookback_months
        slice_length = least("index", lit(31 * lookback_months))
        prior_dates = F.slice("dates", col("index") - slice_length + 1, slice_length)
        prior_event_count = size(
            F.filter(prior_dates, lambda day: day >= col("first_day"))
        )
        return (
            timelines.select("*", posexplode("dates").alias("index", "event_date"))
            .withColumn(
                "first_day", lookback_window("event_date", lookback_months).first
            )
            .select(
                "person_id",
                "event_date",
                prior_event_count.cast("bigint").alias("prior_events"),
                datediff("event_date", get("dates", col("index") - 1)).alias(
                    "days_since_last"
                ),
            )
        )
