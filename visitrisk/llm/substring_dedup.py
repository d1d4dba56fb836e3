"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text. In every window of ``max_chunk_words`` word starts, the
one with the lowest hash becomes a chunk boundary. Boundaries therefore depend only on local content: an
insertion shifts only nearby boundaries, and no word or character is ever split.

Short phrases recur by chance in a large corpus, so each chunk is hashed together with enough following
chunks to form a run of at least ``min_words`` words. All but the first occurrence of a digest are removed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, min_by, sort_array
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from visitrisk.errors import InputError
from visitrisk.llm.tables import keep, deduplicate_by_key, hint_shuffle_hash
from visitrisk.llm.texts import (
    Texts,
    make_list_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_BYTES = 16
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) % 2**GEAR_BYTES for value in range(256)],
    np.uint16,
)

# After this many bytes without whitespace (e.g. in Chinese), a character is treated as a word start
# if its hash has none of the mask bits set.
_UNSPACED_BYTES, _UNSPACED_MASK = 32, 0xC000

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_chunks bigint, n_removed_chunks bigint, removed_bytes bigint, "
    "removed_spans array<struct<begin: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size and minimum duplicate length for substring deduplication.

    Chunks average about half of ``max_chunk_words``. Duplicates shorter than ``min_words`` are never
    removed, and those of at least ``min_words + 2 * max_chunk_words + 7`` words (51 by default) are always
    detected. Only the words before a duplicate's first whole chunk and after its last are retained.
    """

    max_chunk_words: int = 10
    min_words: int = 24

    def __post_init__(self) -> None:
        if min(self.max_chunk_words, self.min_words) < 1:
            raise InputError(f"Expected at least one word: {self}")


def remove_repeated_passages(
    documents: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same document or in one with a lower ``doc_id``.

    Also returns ``n_chunks``, ``n_removed_chunks``, ``removed_bytes``, and ``removed_spans`` as byte
    offsets into the original text. A later exact duplicate becomes empty, a text shorter than ``min_words``
    is unchanged, and null becomes empty. Rows are deduplicated by ``doc_id`` and null ids are dropped.
    Other columns are passed through only if listed in ``carried``.

    Digests are aggregated rather than joined to avoid skew: even a passage found in a third of all
    texts shuffles only one row per task.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text", *carried)
    schema = "doc_id bigint, run int, high bigint, low bigint"
    digests = map_text_batches(
        texts.select("doc_id", "text"), partial(_hash_chunk_runs, chunking), schema
    )
    first_runs = keep(
        digests.groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"), min_by("run", "doc_id").alias("run"))
        .select("doc_id", "run")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("run")).alias("first_runs"))
    )
    texts_with_first_runs = texts.join(hint_shuffle_hash(first_runs), "doc_id", "left")
    return map_text_batches(
        texts_with_first_runs,
        partial(_remove_duplicate_chunks, chunking),
        _RESULT_SCHEMA,
        carried,
    )


def compute_gear_hashes(texts: Texts) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each position, over the preceding bytes of its text."""
    hashes = np.zeros(len(texts.data) + 1, np.uint16)
    hashes[1:] = GEAR_TABLE[texts.data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    starts = texts.offsets[:-1]
    lengths = np.diff(texts.offsets)
    carryover = hashes[starts]
    for step in range(GEAR_BYTES):
        hashes[starts[lengths > step] + step] -= carryover[lengths > step] << step
    return hashes[:-1]


@dataclass(frozen=True)
class Chunks:
    """Chunk boundaries for a batch of texts, and the runs of consecutive chunks to hash.

    Attributes:
        bounds: start byte offset of each chunk, followed by the end offset of the batch.
        offsets: index of each text's first chunk.
        run_begins, run_ends: start (inclusive) and end (exclusive) chunk index of each run.
        run_offsets: index of each text's first run.
    """

    bounds: np.ndarray
    offsets: np.ndarray
    run_begins: np.ndarray
    run_ends: np.ndarray
    run_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, chunking: ChunkingSettings) -> "Chunks":
        hashes = compute_gear_hashes(texts)
        word_bounds = texts.cut(_find_word_starts(texts, hashes)).offsets
        word_offsets = np.searchsorted(word_bounds, texts.offsets)
        cut_points = _find_window_minima(
            hashes[word_bounds[:-1]], word_offsets, chunking.max_chunk_words
        )
        offsets = np.searchsorted(cut_points, word_offsets)

        ends = np.searchsorted(cut_points, cut_points[:-1] + chunking.min_words)
        text_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        starts = np.flatnonzero(ends <= text_ends)
        ends, text_ends = ends[starts], text_ends[starts]
        # If a text's last run ends before the text does, add a run that also covers the trailing chunks.
        to_extend = np.flatnonzero(
            (np.diff(text_ends, append=-1) != 0) & (ends < text_ends)
        )
        starts = np.insert(starts, to_extend + 1, starts[to_extend])
        ends = np.insert(ends, to_extend + 1, text_ends[to_extend])
        return cls(
            word_bounds[cut_points],
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )


def _find_word_starts(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    is_space = texts.is_space()
    near_start = (is_start := ~is_space & np.roll(is_space, 1)) | is_space
    near_start[texts.offsets[texts.offsets < len(near_start)]] = True
    for exponent in range(_UNSPACED_BYTES.bit_length() - 1):
        near_start[2**exponent :] |= near_start[: -(2**exponent)].copy()
    return is_start | (
        ~near_start & texts.is_character_start() & (hashes & _UNSPACED_MASK == 0)
    )


def _find_window_minima(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return cut points: the text offsets and the index of the minimum hash in each window within a text."""
    is_cut_point = np.zeros(len(hashes) + 1, bool)
    is_cut_point[offsets] = True
    if len(hashes) >= width:
        text_indices = offsets_to_segment_ids(offsets)
        window_starts = np.flatnonzero(
            text_indices[: len(text_indices) - width + 1] == text_indices[width - 1 :]
        )
        is_cut_point[
            window_starts
            + sliding_window_view(hashes, width).argmin(axis=1)[window_starts]
        ] = True
    return np.flatnonzero(is_cut_point)


def _hash_chunk_runs(chunking: ChunkingSettings, batch: pa.RecordBatch) -> dict:
    """Return each text's distinct 128-bit run digests, with the run index of their first occurrence in it."""
    texts = Texts.of(batch["text"])
    chunks = Chunks.of(texts, chunking)
    data = texts.data.tobytes()
    spans = zip(
        chunks.bounds[chunks.run_begins].tolist(),
        chunks.bounds[chunks.run_ends].tolist(),
    )
    digests = b"".join([xxh3_128_digest(data[start:end]) for start, end in spans])
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    text_indices = offsets_to_segment_ids(chunks.run_offsets)
    run_indices = np.arange(len(text_indices)) - chunks.run_offsets[text_indices]
    runs = pa.table(
        {
            "doc_id": batch["doc_id"].take(text_indices),
            "high": high,
            "low": low,
            "run": run_indices,
        }
    )
    first_runs = runs.group_by(["doc_id", "high", "low"], use_threads=False).aggregate(
        [("run", "min")]
    )
    first_runs = first_runs.rename_columns({"run_min": "run"})
    return {name: first_runs[name].combine_chunks() for name in first_runs.column_names}


def _remove_duplicate_chunks(chunking: ChunkingSettings, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    chunks = Chunks.of(texts, chunking)
    first_runs = batch["first_runs"]
    is_duplicate = np.ones(len(chunks.run_begins), bool)
    text_indices = offsets_to_segment_ids(
        lengths_to_offsets(first_runs.value_lengths().fill_null(0).to_numpy())
    )
    is_duplicate[chunks.run_offsets[text_indices] + first_runs.flatten().to_numpy()] = (
        False
    )

    start_counts, end_counts = (
        np.bincount(endpoints[is_duplicate], minlength=len(chunks.bounds))
        for endpoints in (chunks.run_begins, chunks.run_ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    sizes = np.diff(chunks.bounds)
    removed_bytes = segment_sum(chunks.offsets, sizes * is_removed)
    deduplicated = Texts(
        texts.data[np.repeat(~is_removed, sizes)],
        texts.offsets - lengths_to_offsets(removed_bytes),
    )
    return {
        "doc_id": batch["doc_id"],
        "text": deduplicated.to_arrow().view(pa.string()),
        "n_chunks": np.diff(chunks.offsets),
        "n_removed_chunks": segment_sum(chunks.offsets, is_removed),
        "removed_bytes": removed_bytes,
        "removed_spans": _merge_removed_spans(chunks, is_removed),
    }


def _merge_removed_spans(chunks: Chunks, is_removed: np.ndarray) -> pa.ListArray:
    """Merge adjacent removed chunks into byte spans for each text."""
    segment_bounds = np.union1d(
        np.flatnonzero(np.diff(is_removed, prepend=False)), chunks.offsets
    )
    is_removed_segment = is_removed[segment_bounds[:-1]]
    starts = segment_bounds[:-1][is_removed_segment]
    ends = segment_bounds[1:][is_removed_segment]
    offsets = np.searchsorted(starts, chunks.offsets)
    text_starts = chunks.bounds[chunks.offsets[offsets_to_segment_ids(offsets)]]
    fields = [chunks.bounds[starts] - text_starts, chunks.bounds[ends] - text_starts]
    return make_list_array(
        offsets, pa.StructArray.from_arrays(fields, ["begin", "end"])
    )
