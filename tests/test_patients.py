"""Tests for patient-level train/test splits, folds and bootstrap resampling."""

import numpy as np
import pytest

from tests.support import assert_same_rows
from visitrisk.operators.bootstrap import compute_confidence_intervals
from visitrisk.operators.sampling import (
    with_patient_folds,
    with_patient_split,
    with_patient_keys,
)
from visitrisk.plans import inputs, modelling, risk


@pytest.fixture(scope="module")
def visits(spark, data_dir):
    tables = (
        inputs.table(spark, data_dir, name).repartition(3)
        for name in ("site_matrix", "site_patient")
    )
    return with_patient_keys(*tables)


def test_patient_split_has_exact_train_fraction_and_no_leakage(spark, data_dir, visits):
    split_df = modelling.patient_level_split(spark, data_dir)
    assert_same_rows(split_df, with_patient_split(visits).select(*split_df.columns))
    split_pdf = split_df.selectExpr(
        "*", "coalesce(patient_id, -row_id - 1) AS patient"
    ).toPandas()
    assert (
        len(split_pdf)
        == split_pdf.row_id.nunique()
        == inputs.table(spark, data_dir, "site_matrix").count()
    )
    patients = split_pdf.groupby("patient").split.agg(["nunique", "first", "size"])
    is_train = patients["first"] == "train"
    assert set(patients["nunique"]) == {1} and is_train.sum() == len(patients) * 4 // 5
    assert (
        0.74 < is_train[patients["size"] == 1].mean() < 0.86
        and 0.74 < is_train.iloc[:1000].mean() < 0.86
    )


def test_folds_are_grouped_by_patient_and_stratified_by_outcome(
    spark, data_dir, visits
):
    folds_df = modelling.patient_level_folds(spark, data_dir)
    assert_same_rows(folds_df, with_patient_folds(visits).select(*folds_df.columns))
    folds_pdf = folds_df.selectExpr(
        "*", "coalesce(patient_id, -row_id - 1) AS patient"
    ).toPandas()
    assert len(folds_pdf) == folds_pdf.row_id.nunique() == visits.count()
    patients = folds_pdf.groupby("patient").agg(
        folds=("fold", "nunique"), fold=("fold", "min"), ever=("outcome", "max")
    )
    assert set(patients.folds) == {1}
    for group in (patients, patients[patients.ever == 0], patients[patients.ever == 1]):
        fold_sizes = group.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_patient_folds_are_empty_for_empty_input(visits):
    assert with_patient_folds(visits.where("false")).select("fold").isEmpty()


def test_fallback_patient_key_does_not_collide_with_real_patient_id(spark):
    keys_df = spark.sql(
        "VALUES (0L, 1L), (1L, NULL), (3L, 1L), (9L, 9L) AS keys(row_id, patient_id)"
    )
    keyed_df = with_patient_keys(spark.range(4).toDF("row_id"), keys_df)
    assert sorted(
        row["count"] for row in keyed_df.groupBy("patient").count().collect()
    ) == [1, 1, 2]


def test_confidence_intervals_match_patient_level_poisson_bootstrap(
    spark, data_dir, visits
):
    intervals_df = risk.metric_confidence_intervals(spark, data_dir)
    scored_df = visits.where("screen_risk BETWEEN 0 AND 1")
    assert_same_rows(
        intervals_df, compute_confidence_intervals(scored_df, "screen_risk", ["site"])
    )
    intervals = {(row.site, row.metric): row for row in intervals_df.collect()}
    for metrics in risk.classification_metrics(spark, data_dir).collect():
        for name in ("accuracy", "sensitivity", "specificity", "auc", "mcc"):
            row = intervals[metrics.site, name]
            assert row.estimate == metrics[name] and (row.ci_low is None) == (
                row.estimate is None
            )

    patient_key_expr = "coalesce(patient_id, -row_id - 1) AS patient"
    scored_pdf = scored_df.selectExpr(
        "site", patient_key_expr, "int(screen_risk > 0.5) = outcome AS hit"
    ).toPandas()
    for site, site_pdf in scored_pdf.groupby("site"):
        patients, row = (
            site_pdf.groupby("patient").hit.agg(["sum", "size"]).to_numpy(),
            intervals[site, "accuracy"],
        )
        correct_counts, sample_sizes = (
            np.random.default_rng(0).poisson(1, (5000, len(patients))) @ patients
        ).T
        bounds = np.percentile(correct_counts / sample_sizes, [0.5, 6, 94, 99.5])
        assert row.patients == len(patients)
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )
