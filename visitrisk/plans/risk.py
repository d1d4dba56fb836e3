"""Risk statistics for the sites' screening score and binary predictors."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.operators import evaluation, risk_scale
from visitrisk.operators.bootstrap import compute_confidence_intervals
from visitrisk.operators.predictor_stats import crude_associations
from visitrisk.operators.sampling import with_patient_keys
from visitrisk.plans import inputs

SCORE_COLUMN = "screen_risk"

_BY_SITE = ("site",)
_TOTAL_COLUMNS = ("total_n", "total_positives")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_scale.filter_valid_scores(
        inputs.table(spark, data_dir, "site_matrix"), SCORE_COLUMN
    )


def _compute_distribution(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()
) -> DataFrame:
    return risk_scale.compute_score_distribution(
        _read_valid_scores(spark, data_dir), SCORE_COLUMN, by
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, sensitivity, specificity, AUC and MCC for each site's binary predictions."""
    return evaluation.classification_report(
        _read_valid_scores(spark, data_dir), SCORE_COLUMN, _BY_SITE
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap patients for 95% confidence intervals on site metrics, to tell real differences from noise."""
    scored_df = with_patient_keys(
        _read_valid_scores(spark, data_dir),
        inputs.table(spark, data_dir, "site_patient"),
    )
    return compute_confidence_intervals(scored_df, SCORE_COLUMN, _BY_SITE)


def site_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's calibration by comparing predicted and observed risk."""
    return evaluation.compute_calibration(
        _read_valid_scores(spark, data_dir), SCORE_COLUMN, _BY_SITE
    )


def rank_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank-based AUC of each site's scores and the AUC of its binary predictions."""
    return evaluation.compute_rank_auc(
        _compute_distribution(spark, data_dir, _BY_SITE), _BY_SITE
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and metrics for each alert threshold from 1% to 99%."""
    return evaluation.sweep_thresholds(
        _read_valid_scores(spark, data_dir), SCORE_COLUMN
    )


def risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 99 exact percentile cut points of the score across all sites."""
    return risk_scale.compute_percentile_cuts(_compute_distribution(spark, data_dir))


def risk_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each site's 99 percentile cut points, within a rank error of 0.01%."""
    return risk_scale.approximate_percentiles(
        _read_valid_scores(spark, data_dir), SCORE_COLUMN, _BY_SITE
    )


def risk_decile_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored visit to a risk decile."""
    scored_df = _read_valid_scores(spark, data_dir)
    cut_points = risk_scale.compute_decile_cuts(
        risk_scale.compute_score_distribution(scored_df, SCORE_COLUMN)
    )
    return scored_df.select(
        "row_id",
        SCORE_COLUMN,
        risk_scale.assign_decile(SCORE_COLUMN, cut_points).alias("decile"),
    )


def risk_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each decile's risk, relative risk, odds ratio and number needed to harm versus all other visits."""
    return risk_scale.compute_decile_risks(_compute_distribution(spark, data_dir)).drop(
        *_TOTAL_COLUMNS
    )


def site_high_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-site risk statistics for deciles with an upper score bound of at least 0.5."""
    distribution_df = _compute_distribution(spark, data_dir, _BY_SITE)
    return risk_scale.get_high_risk_deciles(distribution_df, _BY_SITE).drop(
        *_TOTAL_COLUMNS
    )


def predictor_outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary predictor's crude relative risk, odds ratio and number needed to harm."""
    flag_columns = [
        "sex",
        *inputs.SITE_CATALOGUE.drugs,
        *inputs.SITE_CATALOGUE.conditions,
    ]
    return crude_associations(
        inputs.table(spark, data_dir, "site_matrix"), flag_columns
    )
