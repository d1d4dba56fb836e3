"""Shared streaming helpers for checkpointing alongside the output table and idempotent batch writes.

Records may arrive years late and must still be counted, so no job sets a watermark. State is kept per
output key, never per record. Large deployments should use Spark's RocksDB state store.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitrisk.sources.files import SharedPath


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and batch ID.

    On restart Spark may replay the last batch with the same ID, so ``write_batch`` must be
    idempotent. Without a trigger ``interval``, such as ``"5 minutes"``, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Append a batch to the table at ``path`` as a new partition, unless that partition already exists.

    The write is atomic: data goes to a staging directory that readers ignore, which is then renamed
    to the partition path.
    """
    table_path = SharedPath(rows.sparkSession, path)
    partition_path = table_path / f"batch={batch}"
    staging_path = table_path / f"_attempt-{uuid4().hex}"
    if not partition_path.exists():
        rows.write.parquet(str(staging_path))
        staging_path.rename_to(partition_path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`append_batch` to the table at ``path``."""
    return spark.read.parquet(path).drop("batch")
