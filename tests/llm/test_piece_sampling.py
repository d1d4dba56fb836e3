from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import documents, make_edge_case_texts, prose
from visitrisk.llm.piece_lattice import vocabulary_of
from visitrisk.llm.piece_sampling import (
    SamplingSettings,
    decode_pieces,
    sample_segmentations,
)
from visitrisk.llm.queries import PIECE_MODEL, read_table, sampled_segmentations
from visitrisk.llm.tokenizer import TokenizerFile, tokenizer_path
from visitrisk.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def distribution(spark, path, library):
    """Return a function that enumerates every segmentation of a text with its exact probability."""
    scores = vocabulary_of(TokenizerFile.read(spark, path)).scores

    def enumerate_segmentations(suffix):
        prefixes = (
            (end, library.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *tail)
                for end, piece_id in prefixes
                if piece_id
                for tail in enumerate_segmentations(suffix[end:])
            ]
            if suffix
            else [()]
        )

    def compute_probabilities(text, alpha):
        weights = {
            ids: np.exp(alpha * scores[list(ids)].sum())
            for ids in enumerate_segmentations(library.normalize(text))
        }
        return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}

    return compute_probabilities


def group_samples_by_id(samples_df):
    samples_by_id = defaultdict(list)
    for row in sorted(samples_df.collect()):
        samples_by_id[row.doc_id].append(row)
    for samples in samples_by_id.values():
        assert [row.sample for row in samples] == list(
            range(len({tuple(row.ids) for row in samples}))
        )
        assert samples == sorted(samples, key=lambda row: -row.perturbed)
        assert all(
            row.log_inclusion <= 0 and row.n_tokens == len(row.ids) for row in samples
        )
    return samples_by_id


def test_returns_all_segmentations_when_sample_size_exceeds_population(
    spark, path, distribution
):
    rows = group_samples_by_id(
        sample_segmentations(
            documents(spark, [(1, "then  it.")]), path, SamplingSettings(500)
        )
    )[1]
    assert {tuple(row.ids): np.exp(row.log_prob) for row in rows} == pytest.approx(
        distribution("then  it.", 0.5)
    )
    assert len(rows) > 50 and {row.log_inclusion for row in rows} == {0}


def test_sample_frequencies_match_sampling_without_replacement(
    spark, path, distribution
):
    expected_probs = distribution("to be", 0.1)
    trials = 6000
    docs_df = documents(spark, [(doc_id, "to be") for doc_id in range(trials)])
    rows = sample_segmentations(
        docs_df, path, SamplingSettings(samples=4, alpha=0.1)
    ).collect()
    sample_counts = Counter((row.sample, tuple(row.ids)) for row in rows)
    estimated_probs = Counter()
    for row in rows:
        estimated_probs[tuple(row.ids)] += (
            np.exp(row.log_prob - row.log_inclusion) / trials
        )
    for ids, prob in expected_probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in expected_probs.items()
            if first_ids != ids
        )
        assert (
            sample_counts[0, ids] / trials,
            sample_counts[1, ids] / trials,
        ) == pytest.approx((prob, second_draw_prob), abs=0.02)
    assert estimated_probs == pytest.approx(expected_probs, abs=0.02)


def test_samples_are_deterministic_per_seed_and_doc_id(spark, path):
    text = prose(80, "seeded")
    samples_by_id = group_samples_by_id(
        sample_segmentations(
            documents(spark, [(doc_id, text[doc_id % 2 :]) for doc_id in range(99)]),
            path,
        )
    )
    single_doc_df = documents(spark, [(40, text)])
    assert (
        group_samples_by_id(sample_segmentations(single_doc_df, path))[40]
        == samples_by_id[40]
    )
    assert (
        sample_segmentations(single_doc_df, path, SamplingSettings(seed=1)).first().ids
        != samples_by_id[40][0].ids
        != samples_by_id[42][0].ids
    )


def test_sample_documents_round_trip_through_sentencepiece(spark, data_dir, library):
    samples_by_id = group_samples_by_id(sampled_segmentations(spark, data_dir))
    for doc_id, text in (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        assert len(samples_by_id[doc_id]) == 3 or len(text) < 5
        assert all(
            row.round_trip and library.decode(row.ids) == text
            for row in samples_by_id[doc_id]
        )


def test_handles_edge_cases_and_empty_input(spark, odd, no_documents, path):
    decoded_df = sample_segmentations(odd, path).withColumn(
        "text", decode_pieces(spark, "ids", path)
    )
    samples_by_id = group_samples_by_id(decoded_df)
    decoded_texts = {
        doc_id: {row.text for row in samples}
        for doc_id, samples in samples_by_id.items()
    }
    assert decoded_texts == {
        doc_id: {text or ""} for doc_id, text in make_edge_case_texts().items()
    }
    assert [
        (row.ids, row.log_prob, row.round_trip)
        for row in samples_by_id[100] + samples_by_id[101]
    ] == [([], 0, True)] * 2
    assert sample_segmentations(no_documents, path).collect() == []


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, path, library):
    valid_encodings = [
        library.encode(text, add_bos=True, add_eos=True)
        for text in ("  two blanks", "a▁b 🙂\n", "")
    ]
    piece_id = library.piece_to_id("▁a")
    ids_df = create_literal_df(
        spark,
        [
            (ids,)
            for ids in [
                *valid_encodings,
                None,
                [piece_id, -1, None, 10**6],
                [piece_id, 258],
            ]
        ],
        "ids array<int>",
    )
    actual = [
        text for (text,) in ids_df.select(decode_pieces(spark, "ids", path)).collect()
    ]
    assert actual == [
        *map(library.decode, valid_encodings),
        None,
        library.decode([piece_id, 0, 0, 0]),
        "a�",
    ]
