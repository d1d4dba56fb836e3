"""DataFrame helpers for preparing operator inputs and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from visitrisk.sources.scratch import passing_folder, create_scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, drop null keys, and keep the maximum row per key, ordered by ``columns``.

    Uniqueness is first checked on the key column alone, so a table with unique keys is never shuffled in full.
    """
    df = df.select(key, *columns).where(col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").count():
        return df
    return keep(
        df.groupBy(key).agg(F.max(struct(*columns)).alias("row")).select(key, "row.*")
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join.

    Intended for the narrow side of a join on unique ids, which grows with the corpus. Regardless of
    size, it is never broadcast, and the wide side, which holds the texts, is never sorted.
    """
    return df.hint("shuffle_hash")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage for the lifetime of the application."""
    return _write(df, f"{create_scratch_folder(df.sparkSession, 'result')}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared temporary directory, deleted on exit."""
    table_ids = count()
    with passing_folder(spark, "workspace") as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    The written table survives executor loss, so its shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
