"""Denormalize the cohort's history into the flat table format that hospitals exchange.

The table is defined as a per-patient Cartesian product of distinct diagnosis rows and distinct
(drug code, cause of death) pairs. Both sides are deduplicated before the join, so the result needs
no additional shuffle and its row count can be computed without building it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from visitrisk.functions.measures import total
from visitrisk.operators.history import History
from visitrisk.operators.joins import salted_join
from visitrisk.sources.scratch import materialize

_DIAGNOSIS_KEY = (
    "person_id",
    "condition_icd_code",
    "condition_start_date",
    "healthcare_concept_id",
)


def build_flat_history(history: History) -> DataFrame:
    """Join each diagnosis to its visit's observations and its patient's drugs and causes of death."""
    diagnoses = _materialize_diagnoses(history)
    diagnosis_rows = _build_diagnosis_rows(history, diagnoses)
    joined_df = salted_join(
        diagnosis_rows,
        _join_drugs_and_deaths(history),
        "person_id",
        key_usage=diagnoses,
    )
    return joined_df.select(
        *_DIAGNOSIS_KEY, "observation", "atc", "death_cause_concept_id"
    )


def count_flat_history(history: History) -> DataFrame:
    """Return a single row with ``history_rows``, the row count of :func:`build_flat_history`."""
    diagnosis_rows = _build_diagnosis_rows(history, _materialize_diagnoses(history))
    diagnosis_rows = diagnosis_rows.groupBy("person_id").agg(count("*").alias("lines"))
    pair_counts = (
        _join_drugs_and_deaths(history)
        .groupBy("person_id")
        .agg(count("*").alias("pairs"))
    )
    row_count = total(col("lines") * col("pairs"))
    return diagnosis_rows.join(pair_counts, "person_id").agg(
        row_count.alias("history_rows")
    )


def _materialize_diagnoses(history: History) -> DataFrame:
    """Materialize the cohort's diagnoses so that the largest source table is scanned only once."""
    return materialize(
        history.diagnoses().select("visit_id", *_DIAGNOSIS_KEY), "diagnoses"
    )


def _build_diagnosis_rows(history: History, diagnoses: DataFrame) -> DataFrame:
    observations = history.tables.observation.selectExpr(
        "visit_occurrence_id AS visit_id", "observation_source_value AS observation"
    )
    joined_df = salted_join(
        diagnoses, observations.distinct(), "visit_id", key_usage=diagnoses
    )
    return joined_df.drop("visit_id").distinct()


def _join_drugs_and_deaths(history: History) -> DataFrame:
    drugs = history.dispensings().select("person_id", "atc")
    deaths = history.tables.death.select(
        "person_id", col("cause_concept_id").alias("death_cause_concept_id")
    )
    return (
        history.patients()
        .select("person_id")
        .join(drugs.distinct(), "person_id", "left")
        .join(deaths.distinct(), "person_id", "left")
    )
