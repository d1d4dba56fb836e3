"""Compute exact percentiles and deciles of a risk score, and the observed risk per decile.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module counts
ties first and ranks the distinct scores within range buckets, so no task has to handle all of them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
)

from visitrisk.functions.measures import ALERT_THRESHOLD
from visitrisk.sources.scratch import materialize

DECILES = 10
PERCENTILES = 100
# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def filter_valid_scores(df: DataFrame, score_col: str) -> DataFrame:
    """Keep rows with a score in [0, 1]; null and NaN scores are dropped."""
    return df.where(col(score_col).between(0.0, 1.0))


def compute_score_distribution(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct ``score``, with its cumulative position in the group.

    ``n`` and ``positives`` count the rows with this score, ``n_below`` those with a lower score, and
    ``total_n`` and ``total_positives`` all rows in the group.
    """
    # Adding zero normalizes -0.0 to 0.0, so both land in the same bucket.
    scores_df = df.select(*by, (col(score_col) + 0.0).alias("score"), "outcome")
    count_exprs = [
        count("*").alias("n"),
        count_if(col("outcome") == 1).alias("positives"),
    ]
    score_counts_df = materialize(
        scores_df.groupBy(*by, "score").agg(*count_exprs), "ties"
    )
    bucketed_df = _build_score_bucketizer(score_counts_df).transform(score_counts_df)

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            "n"
        )

    # These windows run over one row per bucket, regardless of how many scores the group has.
    group_window = Window.partitionBy(*by)
    bucket_offsets_df = (
        bucketed_df.groupBy(*by, "slice")
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .select(
            *by,
            "slice",
            count_preceding_rows(group_window.orderBy("slice")).alias("start"),
            F.sum("n").over(group_window).alias("total_n"),
            F.sum("positives").over(group_window).alias("total_positives"),
        )
    )
    return (
        bucketed_df.withColumn(
            "n_below",
            count_preceding_rows(Window.partitionBy(*by, "slice").orderBy("score")),
        )
        .join(bucket_offsets_df, [*by, "slice"])
        .withColumn("n_below", col("start") + col("n_below"))
        .drop("slice", "start")
    )


def _build_score_bucketizer(scores_df: DataFrame) -> Bucketizer:
    """Build a Bucketizer with roughly equal-sized buckets of distinct scores, two per shuffle partition."""
    num_buckets = 2 * int(
        scores_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    bounds = scores_df.approxQuantile("score", probabilities, 0.5 / num_buckets)
    splits = [-math.inf, *sorted({0.0, *bounds}), math.inf]
    return Bucketizer(
        splits=splits, inputCol="score", outputCol="slice", handleInvalid="keep"
    )


def _nearby_cut_range(num_quantiles: int) -> tuple[Column, Column]:
    """Return the indices of the first and last cut less than one position from a row with this score.

    Cut k is at position ``(total_n - 1) * k / num_quantiles`` in the sorted scores. Positions use
    integer arithmetic, so they are exact. If no cut is near the score, first is greater than last.
    """
    first = f"if(n_below = 0, 1, (n_below - 1) * {num_quantiles} div (total_n - 1) + 1)"
    last = f"if(n_below + n = total_n, {num_quantiles - 1}, ((n_below + n) * {num_quantiles} - 1) div (total_n - 1))"
    return expr(f"int({first})"), expr(f"int({last})")


def _interpolate_cut(
    nearby_scores: Column, cut_index: Column, num_quantiles: int
) -> Column:
    """Return an aggregate expression that interpolates a cut from its one or two adjacent scores.

    The result is clamped so it never rounds up to the higher score, which would move that score across the cut.
    """
    low = F.min(nearby_scores)
    high = F.max(nearby_scores)
    fraction = (col("total_n") - 1) * cut_index % num_quantiles / num_quantiles
    just_below_high = least(high * math.nextafter(1.0, 0.0), high - math.ulp(0.0))
    return greatest(low, least(low + (high - low) * fraction, just_below_high))


def compute_quantile_cuts(distribution_df: DataFrame, num_quantiles: int) -> DataFrame:
    """Compute the upper ``cut`` of each ``part`` from 1 to ``num_quantiles - 1`` of an ungrouped distribution."""
    first, last = _nearby_cut_range(num_quantiles)
    return (
        distribution_df.where(first <= last)
        .withColumn("part", explode(sequence(first, last)))
        .groupBy("part", "total_n")
        .agg(_interpolate_cut(col("score"), col("part"), num_quantiles).alias("cut"))
        .drop("total_n")
    )


def compute_percentile_cuts(distribution_df: DataFrame) -> DataFrame:
    """Compute the ``cut`` for each ``percentile`` from 1 to 99, using linear interpolation."""
    return compute_quantile_cuts(distribution_df, PERCENTILES).withColumnRenamed(
        "part", "percentile"
    )


def compute_decile_cuts(distribution_df: DataFrame) -> list[float]:
    """Return the nine decile cuts of an ungrouped distribution, or an empty list if it has no rows."""
    return sorted(
        row.cut for row in compute_quantile_cuts(distribution_df, DECILES).collect()
    )


def approximate_percentiles(
    df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Approximate each group's 99 percentile cuts in a single pass with a mergeable sketch."""
    probabilities = [percentile / PERCENTILES for percentile in range(1, PERCENTILES)]
    return (
        df.groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(score_col, probabilities, SKETCH_ACCURACY).alias("cuts"),
        )
        .select(*by, "n", posexplode("cuts").alias("index", "cut"))
        .select(*by, (col("index") + 1).alias("percentile"), "n", "cut")
    )


def assign_bucket(score_col: str, cuts: Sequence[float]) -> Column:
    """Return the score's 1-based bucket; a score equal to a cut falls in the lower bucket."""
    bounds = expr(
        f"cast(array({', '.join(f'{cut!r}D' for cut in cuts)}) AS array<double>)"
    )
    return size(F.filter(bounds, lambda cut: cut < col(score_col))) + 1


def assign_decile(score_col: str, cuts: Sequence[float]) -> Column:
    """Return the score's decile; lower bounds are exclusive, so a score of exactly 0 gives null."""
    return when(col(score_col) > 0, assign_bucket(score_col, cuts))


def compute_decile_risks(
    distribution_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each decile's risk with that of all other rows in its group.

    A decile is omitted if it is empty or if the other rows lack either outcome class, since there is
    then nothing to compare it with. The number needed to harm is infinite where the risks are
    equal, and the odds ratio is 0 for a decile without negatives.
    """
    n, positives = col("n"), col("positives")
    rest_n = col("total_n") - n
    rest_positives = col("total_positives") - positives
    risk = positives / n
    rest_risk = rest_positives / rest_n
    odds_ratio = try_divide(positives, n - positives) / (
        rest_positives / (rest_n - rest_positives)
    )
    return (
        _count_by_decile(distribution_df, by)
        .where((n > 0) & (rest_positives > 0) & (rest_positives < rest_n))
        .select(
            *by,
            concat(lit("D"), "decile").alias("label"),
            "pmin",
            "pmax",
            "n",
            "positives",
            "total_n",
            "total_positives",
            risk.alias("proportion"),
            (risk / rest_risk).alias("relative_risk"),
            coalesce(odds_ratio, lit(0.0)).alias("odds_ratio"),
            coalesce(try_divide(lit(1), risk - rest_risk), lit(math.inf)).alias("nnh"),
        )
    )


def _count_by_decile(distribution_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute decile bounds and counts, exploding each score to its own decile and those it bounds."""
    first, last = _nearby_cut_range(DECILES)
    decile, score = col("decile"), col("score")
    # One plus the number of cuts before the first row with this score.
    score_decile = expr(
        f"if(n_below = 0, 1, (n_below * {DECILES} - 1) div (total_n - 1) + 1)"
    )
    in_decile = (decile == score_decile) & (score > 0)
    lower_cut = _interpolate_cut(when(decile > first, score), decile - 1, DECILES)
    upper_cut = _interpolate_cut(when(decile <= last, score), decile, DECILES)
    return (
        distribution_df.withColumn("decile", explode(sequence(first, last + 1)))
        .groupBy(*by, "decile", "total_n", "total_positives")
        .agg(
            coalesce(lower_cut, lit(0.0)).alias("pmin"),
            coalesce(upper_cut, lit(1.0)).alias("pmax"),
            F.sum(when(in_decile, col("n"))).alias("n"),
            F.sum(when(in_decile, col("positives"))).alias("positives"),
        )
    )


def get_high_risk_deciles(
    distribution_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the deciles that reach the alert threshold; the others remain in the comparison group."""
    return compute_decile_risks(distribution_df, by).where(
        col("pmax") >= ALERT_THRESHOLD
    )
