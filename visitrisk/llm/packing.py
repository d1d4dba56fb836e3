"""Pack documents into training sequences using best-fit bin packing over a length histogram.

The plan is built from the histogram alone, whose size is bounded by the sequence capacity. Pieces are
then joined to their slots by their rank among pieces of the same length. The result is equivalent to
best-fit decreasing over all pieces, at any scale and without a global sort.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from visitrisk.errors import InputError
from visitrisk.llm.tables import keep, deduplicate_by_key, hint_shuffle_hash, workspace
from visitrisk.llm.texts import (
    Texts,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from visitrisk.llm.tokenizer import ID_TYPE, TokenizerFile
from visitrisk.sources.literals import create_literal_df

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slots for the pieces of one ``length`` whose rank is in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` onward takes ``per_sequence`` pieces, starting at token offset ``used``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    used: int


class _SequenceRange(NamedTuple):
    """``count`` consecutive sequences starting at id ``first``, each with ``room`` tokens of free capacity."""

    room: int
    first: int
    count: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, its ``start`` offset in the document, ``length``, and ``ids``
    as little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``.
    Rows with a null id are dropped, duplicate ids are encoded once, and other columns are ignored.
    """
    if capacity < 1:
        raise InputError(f"Expected a capacity of at least one token: {capacity}")
    tokenizer = TokenizerFile.read(documents.sparkSession, tokenizer_path)
    return map_text_batches(
        deduplicate_by_key(documents, "doc_id", "text"),
        partial(_tokenize_and_split_batch, tokenizer, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a
    hash of their ids, which also randomises the corpus order. Empty input yields no sequences.
    """
    spark = pieces.sparkSession
    pieces = keep(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    slots = create_literal_df(spark, plan_slots(histogram, capacity), schema)
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "used + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` into one row per sequence.

    Each row has ``sequence_id``, ``n_tokens``, the concatenated ``ids``, and, in matching order, the
    ``doc_ids``, ``pieces`` and ``lengths`` needed to build an attention mask.
    """
    with workspace(pieces.sparkSession) as materialize:
        pieces = materialize(pieces.select("doc_id", "piece", "length", "ids"))
        assignments = assign_pieces_to_sequences(pieces.drop("ids"), capacity).drop(
            "length"
        )
        assigned_pieces = keep(
            pieces.join(hint_shuffle_hash(assignments), ["doc_id", "piece"])
        )
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        assigned_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.piece").alias("pieces"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, treating identically filled sequences as one range.

    Each length splits off at most two ranges, and each use of a range at least halves its free capacity.
    The plan therefore has fewer than ``3 * capacity * (log2(capacity) + 1)`` entries for any counts.
    """
    plan, open_ranges, n_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if (best_fit_idx := bisect_left(open_ranges, (length,))) < len(open_ranges):
                seq_range = open_ranges.pop(best_fit_idx)
            else:
                seq_range = _SequenceRange(
                    capacity, n_sequences, -((rank - count) // (capacity // length))
                )
                n_sequences += seq_range.count
            per_sequence = seq_range.room // length
            n_assigned = min(count - rank, seq_range.count * per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_assigned,
                    seq_range.first,
                    per_sequence,
                    capacity - seq_range.room,
                )
            )
            rank += n_assigned

            n_filled, remainder = divmod(n_assigned, per_sequence)
            n_used = n_filled + bool(remainder)
            for subrange in (
                _SequenceRange(seq_range.room % length, seq_range.first, n_filled),
                _SequenceRange(
                    seq_range.room - remainder * length,
                    seq_range.first + n_filled,
                    n_used - n_filled,
                ),
                _SequenceRange(
                    seq_range.room, seq_range.first + n_used, seq_range.count - n_used
                ),
            ):
                if subrange.room and subrange.count:
                    insort(open_ranges, subrange)
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and its ``rank`` within that length.

    The ``n`` pieces of each length are hashed into ``sqrt(n)`` shards. This keeps both the per-shard
    window and the window over a length's shards small, even when lengths are heavily skewed.
    """
    shard_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    shard_counts_df = create_literal_df(
        pieces.sparkSession, shard_counts, "length bigint, shards bigint"
    )
    sharded_pieces = (
        pieces.select("length", struct("*").alias("row"))
        .join(broadcast(shard_counts_df), "length")
        .select(
            "length",
            "row",
            pmod(xxhash64("row.doc_id", "row.piece"), "shards").alias("shard"),
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded_pieces.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    return sharded_pieces.join(shard_offsets, ["length", "shard"]).select(
        "row", "length", (col("before") + rank_in_shard - 1).alias("rank")
    )


def _tokenize_and_split_batch(
    tokenizer: TokenizerFile, capacity: int, end_id: int, batch: pa.RecordBatch
) -> dict:
    ids, offsets = tokenizer.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    piece_offsets = lengths_to_offsets((np.diff(offsets) + capacity - 1) // capacity)
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": np.diff(bounds),
        "ids": Texts(ids.view(np.uint8), bounds * ID_TYPE.itemsize).to_arrow(),
    }
