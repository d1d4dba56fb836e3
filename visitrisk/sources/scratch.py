"""Intermediate tables in the cluster's shared checkpoint folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from visitrisk.sources.files import SharedPath


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint folder, falling back to a subfolder of its warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return SharedPath(
        spark,
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/visitrisk-scratch",
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder, accessible to all executors for the application's lifetime."""
    return str(_get_scratch_root(spark).new_temporary_folder(purpose))


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty temporary folder accessible to all executors, and delete it on exit."""
    with _get_scratch_root(spark).short_lived_folder(purpose) as folder:
        yield str(folder)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to Parquet so downstream steps can reuse the result.

    Unlike a cache, the table survives executor loss, and its accurate size statistics let Spark
    choose between a broadcast and a shuffle join before shuffling the other side.
    """
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Stage ``rows`` as a Parquet table, yield it in the given session, and delete it on exit."""
    with passing_folder(spark, "staged") as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
