"""Streaming jobs that score and monitor feature matrix rows from the study sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from visitrisk.errors import InputError
from visitrisk.models.forest import Forest
from visitrisk.operators.risk_scale import (
    compute_decile_cuts,
    assign_decile,
    compute_score_distribution,
    filter_valid_scores,
)
from visitrisk.sources.files import SharedPath
from visitrisk.sources.keyed_table import KeyedTable
from visitrisk.streaming.runner import append_batch, read_batches, start_foreach_batch

# Scores of exactly 0 are not assigned a decile, but count towards their site's total.
NO_DECILE = 0


class DecileMonitor:
    """Tracks the distribution of each site's incoming visits across fixed baseline risk deciles."""

    def __init__(self, spark: SparkSession, folder: str, score: str = "screen_risk"):
        self._folder = folder
        self._score = score
        self._cuts = SharedPath(spark, f"{folder}/cuts.json")
        self._table = KeyedTable(spark, f"{folder}/deciles", ["site", "decile"])

    def freeze_cuts(self, baseline: DataFrame) -> None:
        """Compute and save decile cut points from ``baseline``, unless cut points are already stored."""
        if not self._cuts.read_record():
            distribution = compute_score_distribution(
                filter_valid_scores(baseline, self._score), self._score
            )
            self._cuts.write_json({"cuts": compute_decile_cuts(distribution)})

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        stored_cuts = self._cuts.read_record()
        if not stored_cuts:
            raise InputError(
                f"No decile cuts are stored at {self._cuts}; freeze them first"
            )
        decile = coalesce(
            assign_decile(self._score, stored_cuts["cuts"]), lit(NO_DECILE)
        )
        counts = (
            filter_valid_scores(stream_df, self._score)
            .groupBy("site", decile.alias("decile"))
            .agg(
                count("*").alias("n"), count_if(col("outcome") == 1).alias("positives")
            )
        )
        return start_foreach_batch(counts, self._folder, self._table.upsert, interval)

    def read(self) -> DataFrame:
        site_total = F.sum("n").over(Window.partitionBy("site"))
        return (
            self._table.read()
            .withColumn("proportion", col("positives") / col("n"))
            .withColumn("site_share", col("n") / site_total)
            .where(col("decile") != NO_DECILE)
        )


class ForestScoring:
    """Scores incoming rows with a saved forest model and appends the results to ``scores/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, stream_df: DataFrame, model_folder: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. ``model_folder`` contains a saved forest or a full model bundle."""
        forest = Forest.load(self._spark, model_folder)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            scores = forest.score(batch_df, ["row_id", "site"])
            append_batch(scores, f"{self._folder}/scores", batch_id)

        return start_foreach_batch(stream_df, self._folder, score_batch, interval)

    def read(self) -> DataFrame:
        return read_batches(self._spark, f"{self._folder}/scores")
