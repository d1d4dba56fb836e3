import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_texts,
    compute_expected_components,
)
from visitrisk.llm.components import connected_components
from visitrisk.llm.tables import deduplicate_by_key, workspace
from visitrisk.llm.texts import (
    BATCH_BYTES,
    Texts,
    Words,
    to_bytes_list,
    map_text_batches,
)
from visitrisk.sources.literals import create_literal_df


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85aé天", max_size=12), min_size=1, max_size=5
    )
)
def test_words_are_split_on_ascii_whitespace(texts):
    encoded = [text.encode() for text in texts]
    words = Words.of(Texts.of(pa.array([b"sliced off", *encoded])[1:]))
    assert to_bytes_list(words.spelling.to_arrow()) == [
        word for text in encoded for word in text.split()
    ]
    assert list(np.diff(words.offsets)) == [len(text.split()) for text in encoded]


def test_deduplicate_by_key_keeps_max_row_per_id(odd):
    assert sorted(deduplicate_by_key(odd, "doc_id", "text").collect()) == sorted(
        make_edge_case_texts().items()
    )


def test_batch_size_is_bounded_without_splitting_texts(spark):
    def measure_batch(batch):
        sizes = [len(text) for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "before_last": [sum(sizes[:-1])] * len(batch),
        }

    sizes = [3 * BATCH_BYTES, *[BATCH_BYTES // 3] * 40]
    sizes_df = documents(spark, [(n, str(size)) for n, size in enumerate(sizes)])
    texts_df = sizes_df.selectExpr("doc_id", "repeat('x', int(text)) AS text")
    actual = sorted(
        map_text_batches(
            texts_df, measure_batch, "doc_id long, size long, before_last long"
        ).collect()
    )
    assert [row.size for row in actual] == sizes
    assert all(row.before_last < BATCH_BYTES for row in actual)


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 260)
    chain_nodes = nodes[:60]
    star_nodes = nodes[60:160]
    sparse_nodes = nodes[160:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(node, star_nodes[0]) for node in star_nodes],
    ]
    edges += [tuple(rng.sample(sparse_nodes, 2)) for _ in range(50)] * 2
    with workspace(spark) as materialize:
        actual = connected_components(
            create_literal_df(spark, edges, "a long, b long"), materialize, 80
        ).collect()
    expected = compute_expected_components(nodes, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
