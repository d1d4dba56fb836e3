import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from visitrisk.catalogue import Catalogue
from visitrisk.plans import modelling

CATALOGUE = Catalogue(
    drugs=("harm.ful", "protective"), conditions=("noise", "constant")
)


def test_local_explanations_rank_dominant_predictor_first_for_every_test_visit(
    spark, awkward_dir
):
    explanations = modelling.local_explanations(spark, awkward_dir).toPandas()
    test_rows = (
        modelling.train_test_split(spark, awkward_dir).where("split = 'test'").collect()
    )
    assert explanations.groupby("row_id").size().to_dict() == {
        row.row_id: 10 for row in test_rows
    }
    assert set(explanations.predictor[explanations["rank"] == 1]) <= {
        "drug_01",
        "cond_03",
    }


def test_reloaded_bundle_scores_unseen_visits_with_saved_percentiles(
    spark, awkward_dir
):
    scores = (
        modelling.bundle_reload_scoring(spark, awkward_dir)
        .toPandas()
        .sort_values("probability")
    )
    original_scores = (
        modelling.forest_scores(spark, awkward_dir).where("split = 'test'").collect()
    )
    assert dict(zip(scores.row_id, scores.probability)) == {
        r.row_id: r.probability for r in original_scores
    }
    assert (
        scores.percentile.is_monotonic_increasing
        and scores.percentile.between(1, 100).all()
    )
    high_risk = scores.dropna(subset="decile_label")
    assert 0 < len(high_risk) == scores.relative_risk.count() < len(scores)
    assert list(high_risk.decile_label) == [
        f"D{math.ceil(percentile / 10)}" for percentile in high_risk.percentile
    ]
