"""Discrimination and calibration metrics for visit risk scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from visitrisk.functions.measures import (
    confusion_counts,
    confusion_metrics,
    is_alert,
    total,
)

PERCENT_STEPS = 100
REPORTED_METRICS = ("accuracy", "sensitivity", "specificity", "auc", "mcc")


def classification_report(
    df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix and classification metrics of a score's binary predictions, per group."""
    counts = df.groupBy(*by).agg(
        count("*").alias("n"), *confusion_counts(is_alert(score_col))
    )
    return counts.select("*", *confusion_metrics(*REPORTED_METRICS))


def compute_calibration(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute calibration metrics per group: the observed-to-expected ratio and the Brier score."""
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        F.sum("outcome").alias("observed"),
        F.sum(score_col).alias("expected"),
        try_divide(F.sum("outcome"), F.sum(score_col)).alias("observed_to_expected"),
        avg((col(score_col) - col("outcome")) ** 2).alias("brier"),
    )


def compute_rank_auc(score_distribution: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact AUC of the raw scores and the AUC of their binary predictions.

    ``rank_auc`` uses the Mann-Whitney sum of the positives' mid-ranks, which avoids a cross join
    of positives and negatives.
    """
    positives = col("positives")
    negatives = col("n") - col("positives")
    predicted_positive = is_alert("score")
    doubled_mid_rank = (2 * col("n_below") + col("n") + 1).cast("decimal(19, 0)")
    totals = score_distribution.groupBy(*by).agg(
        total(when(predicted_positive, positives)).alias("tp"),
        total(when(predicted_positive, negatives)).alias("fp"),
        total(when(~predicted_positive, negatives)).alias("tn"),
        total(when(~predicted_positive, positives)).alias("fn"),
        F.sum(doubled_mid_rank * positives).alias("doubled_ranks"),
    )
    positives = col("tp") + col("fn")
    negatives = col("tn") + col("fp")
    doubled_u_statistic = col("doubled_ranks") - positives.cast("decimal(19, 0)") * (
        positives + 1
    )
    (label_auc,) = confusion_metrics("auc")
    return totals.select(
        *by,
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(
            doubled_u_statistic.cast("double"), 2.0 * positives * negatives
        ).alias("rank_auc"),
        label_auc.alias("label_auc"),
    )


def sweep_thresholds(df: DataFrame, score_col: str) -> DataFrame:
    """Compute the confusion matrix and metrics at each integer ``percent`` threshold from 1 to 99.

    Rows are counted once, in a histogram binned by the highest threshold their score exceeds.
    """
    rounded_percent = rint(col(score_col) * PERCENT_STEPS)
    score_bin = when(
        col(score_col) > rounded_percent / PERCENT_STEPS, rounded_percent
    ).otherwise(rounded_percent - 1)

    def count_predictions(outcome: int, predicted: bool) -> Column:
        def add_bucket_count(acc: Column, bucket: Column) -> Column:
            is_match = (bucket.outcome == outcome) & (
                (bucket.exceeded >= col("percent")) == predicted
            )
            return acc + when(is_match, bucket.n).otherwise(0)

        return aggregate("cells", lit(0).cast("bigint"), add_bucket_count)

    return (
        df.groupBy(score_bin.alias("exceeded"), "outcome")
        .agg(count("*").alias("n"))
        .agg(collect_list(struct("exceeded", "outcome", "n")).alias("cells"))
        .withColumn("percent", explode(sequence(lit(1), lit(PERCENT_STEPS - 1))))
        .select(
            "percent",
            count_predictions(1, predicted=True).alias("tp"),
            count_predictions(0, predicted=True).alias("fp"),
            count_predictions(0, predicted=False).alias("tn"),
            count_predictions(1, predicted=False).alias("fn"),
        )
        .select("*", *confusion_metrics("sensitivity", "specificity", "ppv", "mcc"))
    )
