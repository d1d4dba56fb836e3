from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import LONG_DOC_ID, by_id, documents, make_edge_case_texts, prose
from visitrisk.llm.crf import ChainModel
from visitrisk.llm.quality_classifier import QualityClassifier
from visitrisk.llm.queries import is_held_out, quality_of, quality_scores, read_table
from visitrisk.sources.literals import create_literal_df


def junk(words, seed):
    """Generate synthetic spam text."""
    return prose(words, seed).upper().replace(" ", "!! $$$ ")


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def compute_labelling_probabilities(model, features):
    """Return all possible label sequences for one chain and their probabilities."""
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        labellings @ features @ model.weights
        + model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
    )
    return labellings, weights / weights.sum()


@pytest.fixture(scope="module")
def training(spark):
    texts = [(n, (prose if n % 3 else junk)(20 + 3 * n, n)) for n in range(90)]
    label_rows = [(n, int(n % 3 > 0)) for n in range(88)] + [
        (88, None),
        (89, 7),
        (None, 1),
        (0, 0),
        (500, 1),
    ]
    return documents(spark, texts), labels(spark, label_rows)


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.fit(*training)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    distributions = [
        compute_labelling_probabilities(model, chain)
        for chain in np.split(features, [1, 7])
    ]
    expected = np.concatenate(
        [probabilities @ labellings for labellings, probabilities in distributions]
    )
    assert model.marginals(features, np.array([0, 1, 1, 7, 10, 10])) == pytest.approx(
        expected
    )


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(1)
    true_model = ChainModel(np.array([2.0, -1.0]), np.eye(2) * 1.5)
    features = rng.normal(size=(1500, 4, 2))
    distributions = (
        compute_labelling_probabilities(true_model, chain) for chain in features
    )
    sampled_labels = np.concatenate(
        [
            rng.choice(labellings, p=probabilities)
            for labellings, probabilities in distributions
        ]
    )
    fitted_model = ChainModel.fit(
        features.reshape(-1, 2),
        sampled_labels,
        np.arange(0, 6001, 4),
        np.zeros(2),
        0.01,
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.2)
    assert fitted_model.transitions - fitted_model.transitions.mean() == pytest.approx(
        true_model.transitions - 0.75, abs=0.2
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, data_dir):
    scores = by_id(quality_scores(spark, data_dir))
    labels_df = read_table(spark, data_dir, "labels")
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    for quality in (0, 1):
        held_out_rows = labels_df.where(
            is_held_out() & (col("quality") == quality)
        ).collect()
        assert (
            np.mean([scores[row.doc_id].predicted == quality for row in held_out_rows])
            > 0.9
        )

    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(is_held_out().cast("int") - col("quality"))
    )
    assert (
        by_id(
            quality_of(
                read_table(spark, data_dir, "documents").repartition(3),
                flipped_labels_df,
            )
        )
        == scores
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, classifier):
    lines = [
        prose(39, "a"),
        prose(30, "b"),
        junk(25, "c"),
        junk(39, "d"),
        prose(20, "e"),
    ]
    row = classifier.score(documents(spark, [(1, "\n \n".join(lines))])).first()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    char_counts = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=char_counts))


def test_handles_edge_cases_and_empty_input(spark, classifier, odd, no_documents):
    scores = {doc_id: row.score for doc_id, row in by_id(classifier.score(odd)).items()}
    assert scores.keys() == make_edge_case_texts().keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101] == scores[102] == 0 and scores[LONG_DOC_ID] > 0.9
    assert classifier.score(no_documents).collect() == []
    single_class_model = QualityClassifier.fit(
        odd, labels(spark, [(doc_id, 1) for doc_id in make_edge_case_texts()])
    )
    assert by_id(single_class_model.score(odd))[LONG_DOC_ID].score > 0.9


def test_defaults_to_high_quality_without_labels(spark, training):
    untrained_model = QualityClassifier.fit(training[0], labels(spark, []))
    assert untrained_model.score(training[0]).where("score < 0.9").isEmpty()


def test_model_fitted_on_capped_sample_can_be_saved_and_loaded(
    spark, training, tmp_path
):
    fitted_model = QualityClassifier.fit(*training, max_documents=40, max_lines=100)
    fitted_model.save(spark, f"{tmp_path}/model.json")
    scores = by_id(
        QualityClassifier.load(spark, f"{tmp_path}/model.json").score(training[0])
    )
    assert scores == by_id(fitted_model.score(training[0]))
    assert all((row.score >= 0.7) == (doc_id % 3 > 0) for doc_id, row in scores.items())
