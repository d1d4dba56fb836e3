"""Descriptive statistics for the cohort, computed from the study matrix in list format."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from visitrisk.catalogue import OUTCOME, Catalogue
from visitrisk.functions.demographics import age_band
from visitrisk.session import ship_library
from visitrisk.sources.literals import create_literal_df

# Maximum number of predictors per matrix product, to bound memory usage.
MAX_PRODUCT_DIMENSION = 1_000


def summarize_run(
    source: str, cohort_df: DataFrame, history_count_df: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return a one-row summary of an extraction's size; ``history_count_df`` holds a single count."""
    counts_df = cohort_df.agg(
        count("*").alias("visits"), count_distinct("person_id").alias("patients")
    )
    return counts_df.select(
        lit(source).alias("source"),
        "visits",
        "patients",
        history_count_df.scalar().alias("history_rows"),
        lit(len(catalogue.drugs)).alias("drug_predictors"),
        lit(len(catalogue.conditions)).alias("condition_predictors"),
        lit(len(catalogue)).alias("predictors"),
    )


def compute_column_sums(matrix_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Sum each column over all rows and over positive rows; unused predictors sum to 0."""

    def build_entry(kind, name, value):
        return struct(
            lit(kind).alias("kind"),
            lit(name).alias("name"),
            value.cast("bigint").alias("value"),
        )

    numeric_columns = [("generic", name) for name in catalogue.generic] + [
        (OUTCOME, OUTCOME)
    ]
    entries = concat(
        array(*[build_entry(kind, name, col(name)) for kind, name in numeric_columns]),
        transform("drugs", lambda name: build_entry("drugs", name, lit(1))),
        transform("conditions", lambda name: build_entry("conditions", name, lit(1))),
    )
    sums_df = (
        matrix_df.select(OUTCOME, inline(entries))
        .groupBy("kind", "name")
        .agg(
            F.sum("value").alias("total"),
            F.sum(col("value") * col(OUTCOME)).alias("positive_total"),
        )
    )
    all_columns = [(kind, name) for kind, name, _ in catalogue.predictors] + [
        (OUTCOME, OUTCOME)
    ]
    columns_df = create_literal_df(
        matrix_df.sparkSession, all_columns, "kind string, name string"
    )
    return columns_df.join(sums_df, ["kind", "name"], "left").fillna(0)


def summarize_characteristics(matrix_df: DataFrame) -> DataFrame:
    """Summarize cohort size, prior events, predictor counts and outcome rate by sex and age band."""
    return matrix_df.groupBy("sex", age_band("age").alias("age_band")).agg(
        count("*").alias("n"),
        count_distinct("person_id").alias("patients"),
        avg("events").alias("mean_events"),
        avg(size("drugs")).alias("mean_drugs"),
        avg(size("conditions")).alias("mean_conditions"),
        F.sum(OUTCOME).alias("positives"),
        avg(OUTCOME).alias("outcome_rate"),
    )


def compute_cooccurrence(flags_df: DataFrame) -> DataFrame:
    """Compute the number of shared visits and the Jaccard index for each pair of predictors.

    To avoid exploding pairs per visit, each batch multiplies its indicator matrix by its own
    transpose. Spark then sums these products, whose size depends only on the catalogue.
    """
    ship_library(flags_df.sparkSession)
    a = col("predictor_a")
    b = col("predictor_b")
    visits_both = col("visits_both")
    diagonal_count = F.max(when(a == b, visits_both))
    return (
        flags_df.groupBy("visit_id")
        .agg(collect_list("predictor").alias("predictors"))
        .select("predictors")
        .mapInArrow(
            _count_batch_cooccurrences,
            "predictor_a string, predictor_b string, visits bigint",
        )
        .groupBy(a, b)
        .agg(F.sum("visits").alias("visits_both"))
        .select(
            a,
            b,
            diagonal_count.over(Window.partitionBy(a)).alias("visits_a"),
            diagonal_count.over(Window.partitionBy(b)).alias("visits_b"),
            visits_both,
        )
        .where(a < b)
        .withColumn(
            "jaccard", visits_both / (col("visits_a") + col("visits_b") - visits_both)
        )
    )


def _count_batch_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from count_cooccurrences(batch["predictors"])


def count_cooccurrences(
    name_lists: pa.ListArray, max_names: int = MAX_PRODUCT_DIMENSION
) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts per name pair, halving batches with too many distinct names."""
    names = name_lists.flatten().dictionary_encode()
    if len(names.dictionary) > max_names and len(name_lists) > 1:
        yield from count_cooccurrences(name_lists[: len(name_lists) // 2], max_names)
        yield from count_cooccurrences(name_lists[len(name_lists) // 2 :], max_names)
        return
    indicators = np.zeros((len(name_lists), len(names.dictionary)))
    indicators[
        np.repeat(np.arange(len(name_lists)), name_lists.value_lengths()), names.indices
    ] = 1
    pair_counts = (indicators.T @ indicators).astype(np.int64)
    a, b = pair_counts.nonzero()
    pairs = {
        "predictor_a": names.dictionary.take(a),
        "predictor_b": names.dictionary.take(b),
    }
    yield pa.record_batch({**pairs, "visits": pair_counts[a, b]})
