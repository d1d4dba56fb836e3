"""Repartition small inputs so that expensive per-row work uses all cores."""

from pyspark.sql import DataFrame

# At or above this input size per core, Spark's own file splitting keeps every core busy.
BYTES_PER_CORE = 8 * 2**20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is small and has few files.

    Large tables already have enough partitions and are returned unchanged, as are streams and
    sources of unknown size, such as a database.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or _estimate_input_bytes(df) >= cores * BYTES_PER_CORE
        or len(df._jdf.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of all sources; Spark treats a source of unknown size as very large."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
