"""Readers for a hospital's flat-file export: tab-separated files, each with a header.

Lines are read as raw text so that :func:`visitrisk.operators.export.parse_lines` can validate them
against the declared schema and return the malformed ones. ``path`` is a file, folder or glob pattern.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from visitrisk.sources.scratch import materialize

# Spark reads files in input splits of about 128 MB each, so this limit covers 100 TB.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEY = ["_file", "_split_start"]


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` with its ``file_name`` and 1-based line number in that file (``line_id``)."""
    return with_line_numbers(_select_lines_with_metadata(spark.read.text(path)))


def stream_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from incoming files; use ``with_line_numbers`` to populate ``line_id`` per micro-batch."""
    return _select_lines_with_metadata(spark.readStream.text(path))


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add line numbers to lines read directly from complete files; lines from a table keep their IDs.

    One pass counts the lines in each input split. A line's number is its position in the split plus the
    line count of the file's preceding splits, so a large file is never sorted or read by a single task.
    """
    if _SPLIT_KEY[0] not in lines_df.columns:
        return lines_df
    indexed_df = lines_df.withColumn("_count", monotonically_increasing_id())
    running_total = F.sum("lines").over(
        Window.partitionBy("_file").orderBy("_split_start")
    )
    offsets_df = (
        indexed_df.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("lines"), F.max("_count").alias("last"))
        .select(*_SPLIT_KEY, (running_total - col("last")).alias("_shift"))
    )
    offsets_df = materialize(offsets_df, "line-numbers")
    offsets_df = (
        broadcast(offsets_df)
        if offsets_df.count() <= MAX_BROADCAST_SPLITS
        else offsets_df
    )
    return indexed_df.join(offsets_df, _SPLIT_KEY).selectExpr(
        "_count + _shift AS line_id", "file_name", "line"
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "bigint(NULL) AS line_id",
        "_metadata.file_name",
        "value AS line",
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.file_block_start AS _split_start",
    )
