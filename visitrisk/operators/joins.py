"""Joins that handle data skew, where one hot key holds a large share of the rows.

A shared record for unidentified patients is one such key. No broadcast hints are used: Spark
broadcasts a side if it is small enough and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from visitrisk.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 2_000
STREAM_SALT_BUCKETS = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has at most a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if neither of the join's shuffles
    is shared with an adjacent aggregation on the same key. Adding the keys' hash as an extra join
    key prevents that sharing without changing the result.

    Stateful streaming queries run without AQE, so streaming input is salted instead.
    """
    if df.isStreaming:
        salted_df = df.withColumn(
            "_slice", pmod(F.hash(*df.columns), lit(STREAM_SALT_BUCKETS))
        )
        replicated_df = lookup.withColumn(
            "_slice", explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")
    key_hash = F.hash(*join_keys)
    hashed_df = df.withColumn("_route", key_hash)
    hashed_lookup = lookup.withColumn("_route", key_hash)
    return hashed_df.join(hashed_lookup, [*join_keys, "_route"], how).drop("_route")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    key_usage: DataFrame,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left join two DataFrames, salting hot keys to handle high fan-out.

    AQE sizes a join by its input and cannot detect fan-out, so hot keys are salted: their left rows
    are hashed into salt buckets and their right rows are replicated once per bucket. Other keys are
    not replicated. ``key_usage`` is a cheap-to-scan table with roughly the same key frequencies as
    ``left_df``; it only determines the number of buckets and never affects the result.
    """
    bucket_counts = key_usage.groupBy(join_key).agg(
        ceil(count("*") / rows_per_slice).alias("_slices")
    )
    hot_keys = materialize(bucket_counts.where(col("_slices") > 1), "hot-keys")
    num_buckets = coalesce("_slices", lit(1))
    salted_df = lookup_join(left_df, hot_keys, [join_key], "left").select(
        *left_df.columns, pmod(xxhash64(*left_df.columns), num_buckets).alias("_slice")
    )
    replicated_df = lookup_join(right_df, hot_keys, [join_key], "left").select(
        *right_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_slice")
    )
    return salted_df.join(replicated_df, [join_key, "_slice"], "left").drop("_slice")
