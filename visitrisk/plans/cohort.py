"""Cohort selection queries for the clinical database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from visitrisk.operators.cohort import (
    compute_attrition,
    select_cohort,
    summarize_patients,
    compute_train_test_overlap,
)
from visitrisk.operators.sampling import with_split
from visitrisk.operators.washout import select_index_visits
from visitrisk.plans import inputs
from visitrisk.study import Study


def cohort_visits(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return adult self-harm emergency visits that ended in the study period, one row per visit and case label."""
    return select_cohort(inputs.read_clinical_tables(spark, data_dir), study)


def cohort_patients(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the count and date range of each patient's cohort visits."""
    return summarize_patients(cohort_visits(spark, data_dir, study))


def cohort_attrition(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the visits and patients remaining after each inclusion criterion."""
    return compute_attrition(inputs.read_clinical_tables(spark, data_dir), study)


def washout_index_visits(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Select index visits with non-overlapping follow-up years to reduce the weight of frequent attenders."""
    return select_index_visits(inputs.history(spark, data_dir, study).visits(), study)


def split_patient_overlap(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count test rows that share a visit or patient with the training set in a random 80/20 split."""
    cohort = inputs.history(spark, data_dir, study).cohort
    return compute_train_test_overlap(
        with_split(cohort.withColumn("row_id", xxhash64("visit_id", "observation")))
    )
