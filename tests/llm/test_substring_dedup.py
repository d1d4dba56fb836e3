import random
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.support import by_id, documents, make_edge_case_texts, prose
from visitrisk.llm.queries import deduplicated_passages, read_table
from visitrisk.llm.substring_dedup import (
    GEAR_TABLE,
    ChunkingSettings,
    Chunks,
    compute_gear_hashes,
    remove_repeated_passages,
)
from visitrisk.llm.texts import Texts


def split_into_chunks(text, chunking=ChunkingSettings()):
    data = (text or "").encode()
    return [
        data[start:end]
        for start, end in pairwise(
            Chunks.of(Texts.of(pa.array([data])), chunking).bounds
        )
    ]


def deduplicate_sequentially(texts, chunking=ChunkingSettings()):
    """Deduplicate whitespace-delimited texts in ID order, as a reference implementation."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        chunks, windows, removed = split_into_chunks(texts[doc_id], chunking), [], set()
        for start in range(len(chunks)):
            ends = range(start + 1, len(chunks) + 1)
            valid_ends = (
                end
                for end in ends
                if len(b"".join(chunks[start:end]).split()) >= chunking.min_words
            )
            if end := next(valid_ends, None):
                windows.append((start, end))
        if windows and windows[-1][1] < len(chunks):
            windows.append((windows[-1][0], len(chunks)))
        for start, end in windows:
            if (passage := b"".join(chunks[start:end])) in seen:
                removed.update(range(start, end))
            seen.add(passage)
        result[doc_id] = b"".join(
            chunk for index, chunk in enumerate(chunks) if index not in removed
        ).decode()
    return result


def test_rolling_hash_resets_for_each_text():
    texts = [b"", prose(20, 1).encode(), b"ab", b"", prose(9, 2).encode()]
    expected = []
    for text in texts:
        rolling_hash = 0
        for byte in text:
            expected.append(rolling_hash)
            rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
    assert list(compute_gear_hashes(Texts.of(pa.array(texts)))) == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = prose(2000, "shifted")
    before = split_into_chunks(text)
    after = split_into_chunks(f"new {text[:5000]} a few more words {text[5000:]}")
    assert len({len(chunk.split()) for chunk in before}) > 5
    assert all(len(chunk.split()) <= 10 for chunk in before)
    assert len(set(before) - set(after)) <= 8


@pytest.mark.parametrize(
    "chunking",
    [ChunkingSettings(), ChunkingSettings(6, 1)],
    ids=["runs", "single chunks"],
)
def test_deduplication_matches_sequential_reference(spark, chunking):
    rng = random.Random(0)
    passages = [prose(rng.randint(5, 90), seed) for seed in range(60)]
    texts = {
        doc_id: " ".join(rng.choices(passages, k=rng.randint(0, 5)))
        for doc_id in range(-40, 40)
    }
    actual = by_id(
        remove_repeated_passages(documents(spark, reversed(texts.items())), chunking)
    )
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == deduplicate_sequentially(texts, chunking)


def test_removes_duplicate_passages_over_fifty_words_and_keeps_short_ones(spark):
    rng, texts = random.Random(1), {}
    for case in range(300):
        letters = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51))
        passage = (letters, prose(51, case), prose(23, case))[case % 3]
        for doc_id in (case, 1000 + case):
            texts[doc_id] = (
                f"{prose(rng.randint(1, 30), f'{doc_id}<')} {passage} {prose(12, f'{doc_id}>')}"
            )
    actual = by_id(remove_repeated_passages(documents(spark, texts.items())))
    changed_ids = {
        doc_id for doc_id, row in actual.items() if row.text != texts[doc_id]
    }
    assert changed_ids == {1000 + case for case in range(300) if case % 3 < 2}


def test_text_without_whitespace_is_split_on_character_boundaries(spark):
    chinese = make_edge_case_texts()[107]
    actual = by_id(
        remove_repeated_passages(
            documents(spark, [(1, chinese), (2, f"前{chinese[100:]}后")])
        )
    )
    assert actual[1].text == chinese
    assert (
        len(actual[2].text) < 200 and actual[2].text[0] + actual[2].text[-1] == "前后"
    )


def test_removed_spans_match_text_removed_from_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    actual = by_id(deduplicated_passages(spark, data_dir))
    seen = set()
    for doc_id, text in sorted(texts.items()):
        remaining = bytearray(text.encode())
        row = actual[doc_id]
        for start, end in reversed(row.removed_spans):
            del remaining[start:end]
        assert (row.text, row.removed_bytes) == (
            remaining.decode(),
            len(text.encode()) - len(remaining),
        )
        assert row.text == "" or text not in seen or len(text.split()) < 24
        seen.add(text)


def test_handles_edge_cases_and_empty_input(odd, no_documents):
    actual = {
        doc_id: row.text for doc_id, row in by_id(remove_repeated_passages(odd)).items()
    }
    expected = {doc_id: text or "" for doc_id, text in make_edge_case_texts().items()}
    assert actual[108] and expected.pop(108).startswith(actual.pop(108))
    assert actual == expected
    assert remove_repeated_passages(no_documents).collect() == []
