"""Modelling queries on the multi-site feature matrix, as individual steps and end-to-end jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitrisk.catalogue import VISIT_COLUMN
from visitrisk.jobs.score_visits import score_new_visits
from visitrisk.jobs.study_run import run_study
from visitrisk.jobs.train import Experiment, build_model
from visitrisk.models.transfer import evaluate_cross_site
from visitrisk.operators import predictor_stats, sampling
from visitrisk.operators.matrix import build_database_matrix
from visitrisk.operators.risk_scale import (
    get_high_risk_deciles,
    compute_score_distribution,
)
from visitrisk.operators.risk_tree import fit_risk_tree
from visitrisk.plans import inputs
from visitrisk.plans.inputs import SITE_CATALOGUE
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.matrix_files import read_matrix, write_matrix
from visitrisk.sources.scratch import materialize, create_scratch_folder
from visitrisk.sources.tables import ClinicalTables, FolderSource
from visitrisk.study import Study


def _read_site_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "site_matrix")


def _read_site_matrix_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.with_patient_keys(
        _read_site_matrix(spark, data_dir),
        inputs.table(spark, data_dir, "site_patient"),
    )


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.split(_read_site_matrix(spark, data_dir), SITE_CATALOGUE)


def matrix_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix to files, read it back, and return summary statistics for each column."""
    folder = create_scratch_folder(spark, "matrix")
    write_matrix(_read_site_matrix(spark, data_dir), SITE_CATALOGUE, folder)
    return predictor_stats.describe_columns(*read_matrix(spark, folder))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the rows."""
    return _build_experiment(spark, data_dir).matrix.select(
        "row_id", "site", "outcome", "split"
    )


def patient_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of patients, keeping each patient's rows together."""
    matrix_df = _read_site_matrix_with_patients(spark, data_dir)
    return sampling.with_patient_split(matrix_df).select(
        "row_id", "patient_id", "site", "outcome", "split"
    )


def patient_level_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five cross-validation folds, grouped by patient and stratified by patient-level outcome."""
    matrix_df = _read_site_matrix_with_patients(spark, data_dir)
    return sampling.with_patient_folds(matrix_df).select(
        "row_id", "patient_id", "site", "outcome", "fold"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five cross-validation folds, stratified by outcome."""
    return sampling.with_folds(
        _read_site_matrix(spark, data_dir).select("row_id", "outcome")
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give the minority positive class the same total weight as the negative class."""
    return sampling.with_balanced_weights(
        _read_site_matrix(spark, data_dir).select("row_id", "outcome")
    )


def explainer_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's quartile bins for use in local explanations."""
    return predictor_stats.quartile_bins(
        _read_site_matrix(spark, data_dir), SITE_CATALOGUE
    )


def gini_risk_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable decision tree on the full matrix to identify the main risk groups."""
    return fit_risk_tree(_read_site_matrix(spark, data_dir), SITE_CATALOGUE)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 16 random forest configurations with five-fold cross-validation on the training set."""
    return _build_experiment(spark, data_dir).search()


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default random forest's probability and prediction for every training and test visit.

    The default forest has 200 trees with a maximum depth of 8 and is fitted on the training set only.
    """
    experiment = _build_experiment(spark, data_dir)
    scored_df = experiment.fit().score(experiment.matrix)
    return scored_df.select("row_id", "split", "outcome", "probability", "prediction")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by feature importance in the default forest."""
    return _build_experiment(spark, data_dir).fit().importance()


def forest_decile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed risk in the high-risk deciles of the default forest's training probabilities."""
    experiment = _build_experiment(spark, data_dir)
    scored_df = (
        experiment.fit().score(experiment.training, ["outcome"]).drop("prediction")
    )
    return get_high_risk_deciles(
        compute_score_distribution(materialize(scored_df, "scores"), "probability")
    )


def cross_site_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest per site and evaluate it on every other site."""
    return evaluate_cross_site(_read_site_matrix(spark, data_dir), SITE_CATALOGUE)


def bundle_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model bundle, then score the test visits against its risk scale."""
    experiment = _build_experiment(spark, data_dir)
    scored_df = experiment.export(create_scratch_folder(spark, "bundle")).assess(
        experiment.test, ["row_id"]
    )
    return scored_df.select(
        "row_id", "probability", "percentile", "decile_label", "relative_risk"
    )


def local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictors that contribute most to each test visit's score, using a saved bundle."""
    experiment = _build_experiment(spark, data_dir)
    return experiment.export(create_scratch_folder(spark, "bundle")).explain(
        experiment.test
    )


def matrix_to_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a forest on the training set, refit with the best hyperparameters and export it for the risk app.

    Returns the saved bundle's training and test metrics, with the selected hyperparameters.
    """
    bundle = build_model(
        _build_experiment(spark, data_dir), create_scratch_folder(spark, "bundle")
    )
    best_param_columns = [
        lit(getattr(bundle.forest.settings, name)).alias(name)
        for name in ("trees", "min_split", "max_depth")
    ]
    return bundle.metrics.select(
        *bundle.metrics.drop("label").columns, *best_param_columns, "label"
    )


def full_study_run(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Validate the database, write its feature matrix, and train and export a model from the written files.

    Returns the selected forest's confusion matrix counts on the training and test sets.
    """
    source = FolderSource(spark, data_dir)
    bundle = run_study(
        source, Mappings.read(source), create_scratch_folder(spark, "study"), study
    )
    predictor_count = lit(len(bundle.forest.catalogue)).alias("predictors")
    return bundle.metrics.select(
        "split", "n", predictor_count, "tp", "fp", "tn", "fn", "auc"
    )


def new_visit_risk_scores(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Fit the default forest on the study period and score later visits against its risk scale.

    The study's ``train`` and ``test`` visits are also scored, for comparison with the ``new`` visits.
    """
    source = FolderSource(spark, data_dir)
    mappings = inputs.read_mappings(spark, data_dir)
    matrix = build_database_matrix(ClinicalTables.read(source), mappings, study)
    experiment = Experiment.split(
        materialize(matrix.as_inputs(matrix.catalogue), "matrix"), matrix.catalogue
    )
    bundle = experiment.export(create_scratch_folder(spark, "bundle"))

    start_date = study.last_day + timedelta(days=1)
    new_scores_df = score_new_visits(
        source,
        mappings,
        bundle,
        start_date,
        create_scratch_folder(spark, "scores"),
        study,
    )
    study_scores_df = bundle.assess(experiment.matrix).select(
        f"{VISIT_COLUMN}.*", "split", "probability", "percentile"
    )
    columns = [
        *matrix.ids,
        "split",
        *matrix.catalogue.generic,
        "drugs",
        "conditions",
        "probability",
        "percentile",
    ]
    return study_scores_df.select(*columns).union(
        new_scores_df.withColumn("split", lit("new")).select(*columns)
    )
