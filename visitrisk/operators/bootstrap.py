"""Confidence intervals for classification metrics, using a patient-level Poisson bootstrap.

A patient's visits are correlated, so resampling visits would give intervals that are too narrow. Each
resample gives every patient a Poisson(1) weight. Patients with identical confusion counts are
interchangeable, so a group of ``m`` of them gets a single Poisson(m) weight. After the initial
aggregation, the cost scales with the number of distinct confusion matrices rather than patients.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    percentile,
    posexplode,
    when,
    xxhash64,
)

from visitrisk.functions.measures import confusion_counts, confusion_metrics, is_alert
from visitrisk.operators.evaluation import REPORTED_METRICS
from visitrisk.operators.sampling import SEED

RESAMPLES = 1000
CONFIDENCE = 0.95

_CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def compute_confidence_intervals(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str],
    num_resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Return ``patients``, ``estimate``, ``ci_low`` and ``ci_high`` for each group and ``metric``.

    ``df`` must have a ``patient`` column. Empty resamples and null metric values are excluded.
    """

    @arrow_udf("array<bigint>")
    def draw_weights(patient_counts: pa.Array, keys: pa.Array) -> pa.Array:
        rngs = (np.random.default_rng(key % 2**64) for key in keys.to_pylist())
        counts = [
            rng.poisson(mean, num_resamples)
            for rng, mean in zip(rngs, patient_counts.to_pylist())
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    patient_groups = (
        df.groupBy(*group_cols, "patient")
        .agg(*confusion_counts(is_alert(score_col)))
        .groupBy(*group_cols, *_CONFUSION_COLUMNS)
        .count()
    )
    # Resample 0 is the original sample.
    weights = concat(
        array("count"),
        draw_weights("count", xxhash64(lit(seed), *group_cols, *_CONFUSION_COLUMNS)),
    )
    totals = (
        patient_groups.select("*", posexplode(weights).alias("resample", "times"))
        .groupBy(*group_cols, "resample")
        .agg(
            F.sum("times").alias("drawn"),
            *[F.sum(col("times") * col(c)).alias(c) for c in _CONFUSION_COLUMNS]
        )
        .where("drawn > 0")
    )
    metrics = totals.select(
        *group_cols, "resample", "drawn", *confusion_metrics(*REPORTED_METRICS)
    )
    is_original = col("resample") == 0
    tail_prob = (1 - confidence) / 2
    return (
        metrics.unpivot(
            [*group_cols, "resample", "drawn"],
            list(REPORTED_METRICS),
            "metric",
            "value",
        )
        .groupBy(*group_cols, "metric")
        .agg(
            F.max(when(is_original, col("drawn"))).alias("patients"),
            F.max(when(is_original, col("value"))).alias("estimate"),
            percentile(when(~is_original, col("value")), tail_prob).alias("ci_low"),
            percentile(when(~is_original, col("value")), 1 - tail_prob).alias(
                "ci_high"
            ),
        )
    )
