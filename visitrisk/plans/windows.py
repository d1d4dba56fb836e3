"""Lookback predictors and follow-up outcomes for each cohort visit."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.operators import follow_up, lookback
from visitrisk.plans import inputs
from visitrisk.study import Study


def condition_flags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the condition predictors recorded in each visit's one-year lookback window."""
    condition_map = inputs.table(spark, data_dir, "condition_map")
    return lookback.build_condition_flags(
        inputs.history(spark, data_dir, study), condition_map
    )


def drug_flags(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return each visit's drug predictors, using the patient's diagnosis dates as exposure dates."""
    drug_map = inputs.table(spark, data_dir, "drug_map")
    return lookback.build_drug_flags(inputs.history(spark, data_dir, study), drug_map)


def drug_flags_own_dates(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run a sensitivity analysis of :func:`drug_flags` using the actual dispensing dates."""
    drug_map = inputs.table(spark, data_dir, "drug_map")
    return lookback.build_dispensed_drug_flags(
        inputs.history(spark, data_dir, study), drug_map
    )


def prior_event_counts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the days with an emergency self-harm event in the year before each visit."""
    return lookback.prior_events(inputs.history(spark, data_dir, study))


def prevalence_by_lookback(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each condition predictor's prevalence by lookback window length."""
    condition_map = inputs.table(spark, data_dir, "condition_map")
    return lookback.compute_prevalence_by_lookback(
        inputs.history(spark, data_dir, study), condition_map
    )


def outcome_within_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Label each visit for self-harm or suicide within the following year, with the days to outcome."""
    return follow_up.build_outcome_labels(inputs.history(spark, data_dir, study))


def outcome_own_dates(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Run a sensitivity analysis of the outcome label using the actual observation and death dates."""
    return follow_up.label_outcomes_by_record_date(
        inputs.history(spark, data_dir, study)
    )


def outcome_by_horizon(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the outcome rate by study year and follow-up horizon."""
    return follow_up.compute_outcome_rates(inputs.history(spark, data_dir, study))
