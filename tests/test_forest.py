import re
from dataclasses import replace

import numpy as np
import pytest

from tests.support import auc
from visitrisk.operators.sampling import with_folds
from visitrisk.plans import inputs, modelling, streams
from visitrisk.plans.inputs import SITE_CATALOGUE


@pytest.fixture(scope="module")
def matrix(spark, awkward_dir):
    return inputs.table(spark, awkward_dir, "site_matrix")


def balanced_accuracy(scores):
    return (scores.prediction == scores.outcome).groupby(
        scores.outcome
    ).mean().sum() / 2


def test_forests_generalize_across_large_sites(spark, large_dir):
    metrics_df = modelling.cross_site_forests(spark, large_dir)
    large_site_metrics = metrics_df.where(
        "train_n >= 2000 AND n >= 2000 AND auc IS NOT NULL"
    ).collect()
    assert len(large_site_metrics) > 1 and all(
        row.auc > 0.6 for row in large_site_metrics
    )


def test_default_forest_meets_auc_threshold_on_test_split(spark, data_dir):
    scores = modelling.forest_scores(spark, data_dir).toPandas()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert auc(scores[scores.split == "test"]) > 0.68


def test_streaming_scores_separate_outcome_classes(spark, data_dir):
    outcomes = inputs.table(spark, data_dir, "site_matrix").select("row_id", "outcome")
    scores = (
        streams.stream_forest_scoring(spark, data_dir)
        .join(outcomes, "row_id")
        .toPandas()
    )
    assert len(scores) == scores.row_id.nunique() == outcomes.count()
    means = scores.groupby("outcome").probability.mean()
    assert means[1] - means[0] >= 0.05


def test_feature_importance_identifies_strong_predictors(spark, data_dir):
    ranking = (
        modelling.forest_importance(spark, data_dir).toPandas().sort_values("rank")
    )
    assert list(ranking["rank"]) == list(range(1, 84))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert {"events", "cond_05"} <= set(ranking.predictor[:10])
    assert ranking.importance.iloc[-1] == 0


def test_top_decile_has_high_relative_risk(spark, data_dir):
    deciles = {
        row.label: row
        for row in modelling.forest_decile_risk(spark, data_dir).collect()
    }
    assert deciles["D10"].relative_risk > 2
    scores = (
        modelling.forest_scores(spark, data_dir)
        .where("split = 'train'")
        .toPandas()
        .probability
    )
    for row in deciles.values():
        boundary_ties = max(
            0, (scores == row.pmin).sum() - 1, (scores == row.pmax).sum() - 1
        )
        assert row.pmax >= 0.5 and abs(row.n - row.total_n / 10) <= 1 + boundary_ties
