"""Rule-based quality filtering using text statistics and per-host boilerplate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from visitrisk.llm.tables import keep, deduplicate_by_key, hint_shuffle_hash, workspace
from visitrisk.llm.texts import (
    Texts,
    Words,
    chain,
    make_list_array,
    map_text_batches,
    flag_duplicates,
    offsets_to_segment_ids,
    segment_sum,
)
from visitrisk.operators.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_FIELDS = ("number", "line_words", "line_hash")
_PROFILE_SCHEMA = (
    f"doc_id bigint, host bigint, text_hash bigint, {', '.join(f'{name} bigint' for name in _STATISTICS)}, "
    f"lines array<struct<{', '.join(f'{name}: bigint' for name in _LINE_FIELDS)}>>"
)
_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(SYMBOLS))
# Normalise lines for comparison: lowercase ASCII letters and map every digit to 0.
_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789", b"0" * 9))
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Attributes:
        min_words: minimum word count for a text to pass.
        max_repeat_percent: maximum percentage of words in repeated n-grams for a text to pass.
        max_line_documents, max_line_share: a line is boilerplate for a host if its document frequency
            exceeds both this count and this fraction of the host's documents.
        max_removed_percent: a text is flagged ``depleted`` if a higher percentage of its words is boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50


def judge_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``text`` statistics, boilerplate lines and a ``kept`` flag for each ``doc_id``.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts that are too short
    or repetitive. ``removed_lines`` holds the zero-based indices of boilerplate lines, for ``remove_lines``,
    and ``removed_words`` counts their words. A document is kept unless ``base_failed`` or ``depleted`` is set.

    Boilerplate matching normalises ASCII case, digits and whitespace. Lines are counted over a host's
    distinct documents: exact duplicates count once, so a heavily duplicated text is left for deduplication
    instead of being removed entirely. Null hosts are grouped together. A null or empty text has no words
    and fails. Rows are deduplicated by ``doc_id``, null ids are dropped, and other columns are ignored.
    The texts are read once and never shuffled.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text", host_col).select(
        "doc_id",
        "text",
        xxhash64(host_col).alias("host"),
        xxhash64("text").alias("text_hash"),
    )
    with workspace(documents.sparkSession) as materialize:
        profiles = materialize(map_text_batches(texts, _profile_batch, _PROFILE_SCHEMA))
        lines = profiles.select("doc_id", "host", "text_hash", inline("lines"))
        boilerplate = materialize(_find_boilerplate_lines(profiles, lines, thresholds))
        removals = (
            lookup_join(lines, boilerplate, ["host", "line_hash"], "left_semi")
            .groupBy("doc_id")
            .agg(
                F.sum("line_words").alias("words"),
                collect_list("number").alias("numbers"),
            )
        )

        n_words = col("n_words")
        removed_words = coalesce("words", lit(0))
        is_repetitive = (
            100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        exceeds_removal_limit = (
            100 * removed_words > thresholds.max_removed_percent * n_words
        )
        return keep(
            profiles.join(hint_shuffle_hash(removals), "doc_id", "left").select(
                "doc_id",
                *_STATISTICS,
                base_failed.alias("base_failed"),
                (~base_failed & ~exceeds_removal_limit).alias("kept"),
                exceeds_removal_limit.alias("depleted"),
                removed_words.alias("removed_words"),
                coalesce(sort_array("numbers"), array()).alias("removed_lines"),
            )
        )


def remove_lines(text: Column | str, line_indices: Column | str) -> Column:
    """Remove the lines at the given zero-based indices, in time linear in the text length."""

    def filter_and_join(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0).cast("long"), size(lines) - 1), line_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Passing the lines as an argument splits the text once rather than once per line.
    return when(size(line_indices) == 0, concat(text)).otherwise(
        transform(array(split(text, "\n")), filter_and_join)[0]
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    distinct_doc_count = count_distinct("text_hash")
    host_counts = profiles.groupBy("host").agg(
        distinct_doc_count.alias("host_documents")
    )
    frequent_lines = (
        lines.groupBy("host", "line_hash")
        .agg(distinct_doc_count.alias("documents"))
        .where(col("documents") > thresholds.max_line_documents)
    )
    return (
        lookup_join(frequent_lines, host_counts, ["host"])
        .where(col("documents") > thresholds.max_line_share * col("host_documents"))
        .select("host", "line_hash")
    )


def _profile_batch(batch: pa.RecordBatch) -> dict:
    words = Words.of(Texts.of(batch["text"]))
    byte_offsets = words.spelling.offsets[words.offsets]
    lines, duplicate_counts = _profile_lines(batch["text"].to_pylist())
    return {
        **{name: batch[name] for name in ("doc_id", "host", "text_hash")},
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sum(byte_offsets, words.spelling.is_character_start()),
        "n_symbols": segment_sum(byte_offsets, _IS_SYMBOL_BYTE[words.spelling.data]),
        "n_dup_lines": duplicate_counts,
        "n_repeat_words": segment_sum(words.offsets, _flag_repeated_ngrams(words)),
        "lines": lines,
    }


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    ngram_hashes = chain(
        offsets_to_segment_ids(words.offsets), words.window_hashes(REPEAT_WINDOW)
    )
    in_repeated_ngram = np.zeros(len(words), bool)
    in_repeated_ngram[
        starts[flag_duplicates(ngram_hashes[starts]), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return in_repeated_ngram


def _profile_lines(texts: list[bytes]) -> tuple[pa.ListArray, list[int]]:
    """Return each text's non-blank lines as (index, word count, hash), and its duplicate line count."""
    line_records = []
    offsets = [0]
    duplicate_counts = []
    for text in texts:
        seen = set()
        for index, line in enumerate(text.split(b"\n")):
            if words := line.translate(_NORMALISATION_TABLE).split():
                seen.add(line)
                line_records.append(
                    (index, len(words), xxh3_64_intdigest(b" ".join(words)))
                )
        duplicate_counts.append(len(line_records) - offsets[-1] - len(seen))
        offsets.append(len(line_records))
    fields = (
        np.array(line_records, np.uint64)
        .view(np.int64)
        .reshape(-1, len(_LINE_FIELDS))
        .T
    )
    return (
        make_list_array(
            np.array(offsets), pa.StructArray.from_arrays(list(fields), _LINE_FIELDS)
        ),
        duplicate_counts,
    )
