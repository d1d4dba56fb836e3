"""Token counting with a cache keyed by content digest and tokenizer digest."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, unhex

from visitrisk.llm.tables import keep, deduplicate_by_key, workspace
from visitrisk.llm.texts import map_text_batches
from visitrisk.llm.tokenizer import TokenizerFile
from visitrisk.operators.joins import lookup_join
from visitrisk.sources.files import SharedPath

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_folder: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens`` and a ``cache_hit`` flag for each document's full ``text``.

    Null texts become empty before ``normalise`` is applied. The normalised text is both hashed and
    tokenized, so a cache hit is always exact. Cache misses are deduplicated by digest, so each distinct
    text is tokenized once, and the new counts are appended to the cache.

    The cache is a Parquet table partitioned by ``tokenizer_digest``. Failed or concurrent runs can at
    worst append duplicate entries, which do not affect results. An empty text has 0 tokens.
    Rows are deduplicated by ``doc_id``, null ids are dropped, and other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = TokenizerFile.read(spark, tokenizer_path)
    cache_path = f"{cache_folder}/tokenizer_digest={tokenizer.digest}"
    normalised_text = normalise(coalesce(col("text"), lit("")))
    texts = deduplicate_by_key(documents, "doc_id", "text").withColumn(
        "text", normalised_text
    )

    with workspace(spark) as materialize:
        cache_keys = materialize(
            texts.select(
                "doc_id",
                octet_length("text").cast("long").alias("n_bytes"),
                unhex(sha2("text", 256)).alias("content_digest"),
            )
        )
        lookups = materialize(
            lookup_join(
                cache_keys,
                _read_cached_counts(spark, cache_path),
                ["content_digest"],
                "left",
            )
        )
        hits = lookups.where("n_tokens IS NOT NULL")
        misses = lookups.where("n_tokens IS NULL").drop("n_tokens")

        # Materialize so Spark has size statistics and can broadcast a small set of misses instead of shuffling the texts.
        distinct_misses = materialize(
            misses.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id"))
        )
        new_counts = materialize(
            map_text_batches(
                texts.join(distinct_misses, "doc_id"),
                partial(_count, tokenizer),
                CACHE_SCHEMA,
            )
        )
        if not new_counts.isEmpty():
            new_counts.write.mode("append").parquet(cache_path)

        resolved_misses = lookup_join(
            misses, new_counts, ["content_digest"]
        ).withColumn("cache_hit", lit(False))
        all_counts = hits.withColumn("cache_hit", lit(True)).unionByName(
            resolved_misses
        )
        return keep(all_counts.select("doc_id", "n_bytes", "n_tokens", "cache_hit"))


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if SharedPath(spark, cache_path).exists() else []
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*paths)
        .dropDuplicates(["content_digest"])
    )


def _count(tokenizer: TokenizerFile, batch: pa.RecordBatch) -> dict:
    _, offsets = tokenizer.encode(batch["text"])
    return {"content_digest": batch["content_digest"], "n_tokens": np.diff(offsets)}
