import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import settings
from visitrisk.functions.measures import confusion_metrics
from visitrisk.operators import risk_scale
from visitrisk.operators.evaluation import compute_rank_auc, sweep_thresholds
from visitrisk.plans.risk import risk_percentiles_approx
from visitrisk.sources.literals import create_literal_df


def make_scores_df(spark, scores, outcomes=None):
    outcomes = [0] * len(scores) if outcomes is None else outcomes
    columns = {
        "risk": pa.array(scores, pa.float64()),
        "outcome": pa.array(outcomes, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_score_distribution(spark, scores, outcomes=None):
    return risk_scale.compute_score_distribution(
        make_scores_df(spark, scores, outcomes), "risk"
    )


@pytest.mark.parametrize("rows", [1, 2, 101, 3000])
def test_percentiles_match_numpy(spark, rows):
    scores = np.round(np.random.default_rng(rows).random(rows) ** 6, 4)
    cuts = dict(
        risk_scale.compute_percentile_cuts(
            make_score_distribution(spark, scores)
        ).collect()
    )
    assert cuts == pytest.approx({q: np.percentile(scores, q) for q in range(1, 100)})


def test_percentiles_match_numpy_with_many_shuffle_partitions(spark):
    scores = np.random.default_rng(0).random(40_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        cuts = dict(
            risk_scale.compute_percentile_cuts(
                make_score_distribution(spark, scores)
            ).collect()
        )
    assert cuts == pytest.approx({q: np.percentile(scores, q) for q in range(1, 100)})


def test_empty_input_returns_no_cuts_but_all_thresholds(spark):
    assert risk_scale.compute_percentile_cuts(
        make_score_distribution(spark, [])
    ).isEmpty()
    assert risk_scale.compute_decile_risks(make_score_distribution(spark, [])).isEmpty()
    sweep_rows = sweep_thresholds(make_scores_df(spark, []), "risk").collect()
    assert sorted(sweep_rows) == [(percent, *[0] * 8) for percent in range(1, 100)]


@pytest.mark.parametrize("low", [0.3, math.nextafter(0.5, 0), math.ulp(0.0)])
def test_decile_cuts_separate_adjacent_doubles(spark, low):
    scores = [low, math.nextafter(low, 1)]
    cuts = risk_scale.compute_decile_cuts(make_score_distribution(spark, scores))
    deciles_df = make_scores_df(spark, scores).select(
        "risk", risk_scale.assign_decile("risk", cuts)
    )
    assert dict(deciles_df.collect()) == {scores[0]: 1, scores[1]: 10}


def test_decile_table_edge_cases(spark):
    scores = [0.0, 0.0, *np.linspace(0.1, 0.9, 18)]
    outcomes = [0, 0, *[0, 1] * 8, 1, 1]
    rows = risk_scale.compute_decile_risks(
        make_score_distribution(spark, scores, outcomes)
    ).collect()
    deciles = {row.label: row for row in rows}
    assert set(deciles) == {f"D{decile}" for decile in range(2, 11)}
    assert (deciles["D5"].relative_risk, deciles["D5"].nnh) == (1.0, math.inf)
    assert (deciles["D10"].pmax, deciles["D10"].odds_ratio) == (1.0, 0.0)
    assert deciles["D10"].relative_risk == pytest.approx(18 / 8)


def test_decile_containing_all_positives_is_excluded(spark):
    distribution_df = make_score_distribution(
        spark, np.linspace(0.1, 0.9, 10), [0] * 9 + [1]
    )
    assert "D10" not in {
        row.label for row in risk_scale.compute_decile_risks(distribution_df).collect()
    }


def test_rank_auc_matches_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    scores = np.round(rng.random(500), 1)
    outcomes = (rng.random(500) < scores).astype(int)
    expected_auc = (
        np.sign(scores[outcomes == 1][:, None] - scores[outcomes == 0]).mean() / 2 + 0.5
    )
    result = compute_rank_auc(
        make_score_distribution(spark, scores, outcomes), by=[]
    ).first()
    assert result.rank_auc == pytest.approx(expected_auc)


def test_mcc_does_not_overflow_on_large_counts(spark):
    counts = [[4 * 10**12, 10**12, 4 * 10**12, 10**12]]
    confusion_df = create_literal_df(
        spark, counts, "tp bigint, fp bigint, tn bigint, fn bigint"
    )
    assert confusion_df.select(*confusion_metrics("mcc")).first().mcc == pytest.approx(
        0.6
    )


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    matrix_pdf = pq.read_table(f"{data_dir}/site_matrix.parquet").to_pandas()
    scores_by_site = dict(
        list(
            matrix_pdf[matrix_pdf.screen_risk.between(0, 1)].groupby("site").screen_risk
        )
    )
    cuts = risk_percentiles_approx(spark, data_dir).collect()
    assert len(cuts) == 99 * len(scores_by_site)
    for site, percentile, n, cut in cuts:
        assert n == len(scores_by_site[site])
        assert (scores_by_site[site] < cut).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (scores_by_site[site] <= cut).sum() >= (percentile / 100 - 0.001) * n - 1
