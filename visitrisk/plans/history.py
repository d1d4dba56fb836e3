"""Patient history queries that derive dated facts from the cohort's raw diagnoses."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.operators.flat_history import build_flat_history
from visitrisk.operators.history import DIAGNOSIS_COLUMNS
from visitrisk.plans import inputs
from visitrisk.study import Study


def history_diagnoses(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return cohort patients' diagnoses at adult visits, the source of all predictor and outcome dates."""
    return inputs.history(spark, data_dir, study).diagnoses().select(*DIAGNOSIS_COLUMNS)


def patient_history(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the denormalized history: diagnoses joined to visit observations, drugs and causes of death."""
    return build_flat_history(inputs.history(spark, data_dir, study))


def condition_facts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the distinct dates of each condition predictor for each cohort patient."""
    condition_map = inputs.table(spark, data_dir, "condition_map")
    return (
        inputs.history(spark, data_dir, study).condition_facts(condition_map).distinct()
    )


def drug_facts(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return each cohort patient's drug predictors, repeated for each of the patient's diagnosis dates."""
    return inputs.history(spark, data_dir, study).drug_facts(
        inputs.table(spark, data_dir, "drug_map")
    )


def event_and_outcome_dates(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the dates on which each cohort patient has a self-harm event or a positive outcome."""
    return inputs.history(spark, data_dir, study).outcome_dates()
