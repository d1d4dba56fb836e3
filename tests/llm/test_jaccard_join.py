import random
from itertools import combinations

import pytest

from tests.llm.support import (
    by_id,
    documents,
    make_edge_case_texts,
    prose,
    run_duckdb_query,
    compute_expected_components,
)
from tests.support import assert_same_rows
from visitrisk.llm import jaccard_join
from visitrisk.llm.jaccard_join import (
    SimilaritySettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from visitrisk.llm.queries import jaccard_groups, read_table
from visitrisk.llm.queries_sql import JACCARD_GROUPS


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_jaccard_groups(texts, width, threshold_percent):
    """Return the expected rows, keyed by id, by comparing every pair of documents."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in compute_expected_components(shingle_sets, edges).items()
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def test_groups_match_duckdb_on_sample_documents(spark, data_dir):
    expected = run_duckdb_query(
        JACCARD_GROUPS, documents=read_table(spark, data_dir, "documents")
    )
    assert_same_rows(jaccard_groups(spark, data_dir), expected)


@pytest.mark.parametrize(("width", "percent", "orders"), [(5, 80, 3), (1, 60, 5)])
def test_groups_match_brute_force_on_chains_clusters_and_small_vocabularies(
    spark, monkeypatch, width, percent, orders
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SLICE", 20)
    rng = random.Random(0)
    chain_texts = [prose(100, "chain")]
    for _ in range(40):
        chain_texts.append(apply_random_edits(chain_texts[-1], 2, rng))
    cluster_texts = [
        apply_random_edits(prose(80, "crowd"), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    shared_footer_texts = [
        f"{prose(rng.randint(0, 12), n)} {prose(40, 'footer')}" for n in range(60)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
        for _ in range(250)
    ]
    all_texts = [*chain_texts, *cluster_texts, *shared_footer_texts, *small_vocab_texts]
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()),
        SimilaritySettings(width, percent / 100, orders),
    )
    assert by_id(groups_df) == brute_force_jaccard_groups(texts, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(prose(90, n % 3), rng.randint(0, 3), rng) for n in range(90)
    ] + [prose(50, "alone")]
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs_df, members_df = find_similar_pairs(documents(spark, enumerate(texts)))
    assert sorted(members_df.collect()) == [
        (doc_id, len(shingle_set), shingle_sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    distinct_pairs = combinations(
        sorted({shingle_sets.index(shingle_set) for shingle_set in shingle_sets}), 2
    )
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in distinct_pairs
    ]
    assert sorted(pairs_df.collect()) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    words = prose(150, "copied").split()
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(1000)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_edge_cases_and_pairs_at_threshold(spark, odd):
    words = prose(23, "tie").split()
    texts = {1: " ".join(words), 2: "\t".join(words[:20]), 3: " ".join(words[:17])}
    texts |= {4: "WORD", 5: "É", 6: "é", 7: "word word", 8: None}
    docs_df = odd.unionByName(documents(spark, texts.items()), allowMissingColumns=True)
    actual = by_id(find_near_duplicate_groups(docs_df, SimilaritySettings(4, 0.85)))
    assert actual == brute_force_jaccard_groups(texts | make_edge_case_texts(), 4, 85)
    assert [actual[doc_id].component_id for doc_id in (2, 3, 103, 6, 100)] == [
        1,
        3,
        4,
        6,
        100,
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
