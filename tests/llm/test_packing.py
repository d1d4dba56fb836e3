from collections import Counter, defaultdict
from itertools import accumulate
from math import log2
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_texts
from visitrisk.errors import InputError
from visitrisk.llm.packing import (
    tokenize_into_pieces,
    pack_sequences,
    assign_pieces_to_sequences,
    plan_slots,
)
from visitrisk.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from visitrisk.llm.tokenizer import tokenizer_path


def tokenize_documents(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts
    }


def compute_best_fit_sizes(lengths, capacity):
    sequence_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in sequence_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            sequence_sizes.remove(best_fit_size)
        sequence_sizes.append(best_fit_size + length)
    return sorted(sequence_sizes)


def get_sequence_sizes(placements):
    """Check that ``(sequence_id, offset, length)`` placements are contiguous and return sorted sequence sizes."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    assert list(sequences) == list(range(len(sequences)))
    return sorted(sum(spans[-1]) for spans in sequences.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25), max_size=10))
def test_plan_is_best_fit_decreasing(histogram):
    placements = []
    for slots in plan_slots(histogram, 30):
        for piece_index in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(piece_index, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence_index,
                    slots.used + slot_index * slots.length,
                    slots.length,
                )
            )
    assert Counter(length for *_, length in placements) == histogram
    assert get_sequence_sizes(placements) == compute_best_fit_sizes(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, start=1)), 2048)) < 3 * 2048 * (
        log2(2048) + 1
    )


def test_sample_documents_are_split_and_packed(spark, data_dir):
    rows = packed_pieces(spark, data_dir).collect()
    expected = []
    for doc_id, token_ids in tokenize_documents(
        read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    ).items():
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = np.array(token_ids[start : start + 2048], "<u4")
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), crc32(piece_tokens))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_sizes = get_sequence_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_sizes == compute_best_fit_sizes([row.length for row in rows], 2048)


def test_edge_case_documents_round_trip_through_packing(odd):
    pieces = []
    for row in pack_sequences(
        tokenize_into_pieces(odd, tokenizer_path(PACKING_TOKENIZER), 300), 300
    ).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == row.n_tokens <= 300
        pieces += zip(
            row.doc_ids,
            row.pieces,
            map(list, np.split(token_ids, np.cumsum(row.lengths))),
        )
    tokens_by_id = defaultdict(list)
    for doc_id, _, token_ids in sorted(pieces):
        tokens_by_id[doc_id] += token_ids
    assert tokens_by_id == tokenize_documents(make_edge_case_texts().items())


def test_only_documents_exceeding_capacity_are_split(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b c d")])
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_path(PACKING_TOKENIZER), capacity=4
    ).drop("ids")
    assert sorted(pieces_df.collect()) == [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1)]


def test_equal_length_pieces_are_assigned_independently_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 3, 7) AS length", "1 AS rank"
    )
    rows = sorted(assign_pieces_to_sequences(pieces_df, 10).collect())
    assert rows == sorted(
        assign_pieces_to_sequences(pieces_df.repartition(3), 10).collect()
    )
    assert (
        get_sequence_sizes((row.sequence_id, row.offset, row.length) for row in rows)
        == [7] * 1000 + [10] * 1000
    )
    with pytest.raises(
        InputError, match="2000 pieces do not have a length from 1 to 6"
    ):
        assign_pieces_to_sequences(pieces_df, 6)


def test_empty_input_returns_no_sequences(no_documents):
    assert (
        pack_sequences(
            tokenize_into_pieces(no_documents, tokenizer_path(PACKING_TOKENIZER))
        ).collect()
        == []
    )
