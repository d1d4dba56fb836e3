"""Confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide, when

ALERT_THRESHOLD = 0.5


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value_col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value_col), lit(0))


def is_alert(score_col: str) -> Column:
    """Convert a score to a binary prediction. A score equal to the threshold is classified as negative."""
    return col(score_col) > ALERT_THRESHOLD


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates comparing predictions with ``outcome``."""
    actual = col("outcome") == 1
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & ~actual).alias("tn"),
        count_if(~predicted & actual).alias("fn"),
    ]


def confusion_metrics(*names: str) -> list[Column]:
    """Compute the requested metrics from the four confusion matrix count columns.

    A metric with a zero denominator is 0. The exception is ``auc``, the area under the ROC curve of
    the binary predictions: it equals ``balanced_accuracy``, but is null unless both classes are present.
    """
    # Cast to double because the products in the Matthews correlation coefficient can overflow a bigint.
    tp, fp, tn, fn = (
        col(count_col).cast("double") for count_col in ("tp", "fp", "tn", "fn")
    )
    positives, negatives = tp + fn, tn + fp
    sensitivity = share(tp, positives)
    specificity = share(tn, negatives)
    balanced_accuracy = (sensitivity + specificity) / 2
    metrics = {
        "accuracy": share(tp + tn, positives + negatives),
        "sensitivity": sensitivity,
        "specificity": specificity,
        "ppv": share(tp, tp + fp),
        "balanced_accuracy": balanced_accuracy,
        "auc": when((positives > 0) & (negatives > 0), balanced_accuracy),
        "mcc": share(
            tp * tn - fp * fn, sqrt((tp + fp) * positives * negatives * (tn + fn))
        ),
    }
    return [metrics[name].alias(name) for name in names]
