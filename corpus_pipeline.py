"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and recompute ``n_chars`` when they modify the text.
Rows with a null ``doc_id`` are dropped, duplicate ids are resolved by keeping the row whose text sorts
last, null text is treated as empty, and empty input produces empty output.

Usage: spark-submit corpus_pipeline.py <folder with documents and labels> <output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from visitrisk.llm.jaccard_join import find_near_duplicate_groups
from visitrisk.llm.packing import tokenize_into_pieces, pack_sequences
from visitrisk.llm.quality_rules import judge_quality, remove_lines
from visitrisk.llm.queries import (
    MIN_QUALITY,
    PACKING_TOKENIZER,
    fit_classifier,
    read_table,
)
from visitrisk.llm.substring_dedup import remove_repeated_passages
from visitrisk.llm.tables import keep, deduplicate_by_key, hint_shuffle_hash, workspace
from visitrisk.llm.tokenizer import tokenizer_path
from visitrisk.session import session_builder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate-heavy documents, and strip boilerplate lines from the rest."""
    filtered_df = _join_decisions(
        docs, judge_quality(docs).where("kept").select("doc_id", "removed_lines")
    )
    return _recompute_n_chars(
        _restore_columns(
            filtered_df.withColumn("text", remove_lines("text", "removed_lines")), docs
        )
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a line classifier on the labelled documents and drop documents scoring below ``MIN_QUALITY``."""
    classifier = fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    aliased_df = _alias_passthrough_columns(docs)
    scored_df = classifier.score(aliased_df, carried=aliased_df.drop("doc_id").columns)
    return _restore_columns(scored_df.where(col("score") >= MIN_QUALITY), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (linked by Jaccard >= 0.8 on five-word shingles)."""
    canonical_ids_df = (
        find_near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    )
    return _restore_columns(_join_decisions(docs, canonical_ids_df), docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, dropping documents that become empty as a result."""
    aliased_df = _alias_passthrough_columns(docs)
    deduplicated_df = remove_repeated_passages(
        aliased_df, carried=aliased_df.drop("doc_id", "text").columns
    )
    return _recompute_n_chars(
        _restore_columns(deduplicated_df.where("removed_bytes = 0 OR text != ''"), docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return one row per training sequence of up to 2048 tokens."""
    return pack_sequences(tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias columns other than ``doc_id`` and ``text`` by position to avoid collisions with operator columns."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return docs.toDF(*aliases)


def _restore_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the aliased columns of ``docs`` from ``rows`` and restore their original names."""
    return rows.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _join_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Alias the passthrough columns, deduplicate, and inner join with ``decisions_df`` on ``doc_id``."""
    aliased_df = _alias_passthrough_columns(docs)
    deduplicated_df = deduplicate_by_key(
        aliased_df, "doc_id", "text", *aliased_df.drop("doc_id", "text").columns
    )
    return deduplicated_df.join(hint_shuffle_hash(decisions_df), "doc_id")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(session_builder("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(
        sys.argv[2]
    )
