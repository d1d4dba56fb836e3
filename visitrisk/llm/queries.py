"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, when

from visitrisk.errors import InputError
from visitrisk.llm.embedding_dedup import find_near_duplicate_vectors
from visitrisk.llm.jaccard_join import SimilaritySettings, find_near_duplicate_groups
from visitrisk.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from visitrisk.llm.piece_sampling import sample_segmentations
from visitrisk.llm.quality_classifier import QualityClassifier
from visitrisk.llm.quality_rules import judge_quality
from visitrisk.llm.substring_dedup import remove_repeated_passages
from visitrisk.llm.tables import keep
from visitrisk.llm.token_counts import count_tokens
from visitrisk.llm.tokenizer import tokenizer_path
from visitrisk.llm.url_filters import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_pattern_rules,
    create_rule_table,
    compile_site_rules,
)
from visitrisk.llm.warc import read_archives, resolve_revisits, write_archives
from visitrisk.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.7

# Per-site allow and block rules, as (verdict, host, path prefix).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Blocklist for all other sites: gambling, pills, adult content, spam, advertising, and non-content pages.
BLOCKED_PATTERNS = (
    "^casino^",
    "^bets^",
    "^poker^",
    "^cheap*pills^",
    "^viagra^",
    "||adult^",
    "^porn^",
    "||spam^",
    "||ads^",
    "/wp-login.php^",
    "/cart/*/checkout^",
    ".exe|",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_classifier(documents: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a quality classifier, excluding the held-out labels."""
    return QualityClassifier.fit(documents, labels.where(~is_held_out()))


def quality_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier and return each document's scores, predicted label and held-out flag."""
    scores = fit_classifier(documents, labels).score(documents)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "line_scores"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read back each page's metadata using only those files."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = keep(
        read_archives(spark, archive_dir)
        .withColumn("page_id", col("headers")["page-id"].cast("long"))
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .drop("headers", "payload", "url")
    )
    if corrupt_count := records.where("fault IS NOT NULL").count():
        raise InputError(f"{corrupt_count} records in {archive_dir} are damaged")
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Return byte and token counts per document. Pass ``cache_folder`` to reuse counts across runs."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
        cache_folder or create_scratch_folder(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the line-level quality classifier and flag held-out documents."""
    return quality_of(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, boilerplate lines and whether it passes the quality rules."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    site_rules = create_rule_table(spark, SITE_RULES, "verdict", "host", "path")
    pattern_rules = create_rule_table(
        spark, [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        compile_site_rules(site_rules).union(compile_pattern_rules(pattern_rules)),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document and decode each as a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(width=4, threshold=0.85),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its token id checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
