"""Outcome labels and rates for each cohort visit's post-discharge follow-up window."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    year,
)

from visitrisk.functions.dates import follow_up_window
from visitrisk.operators.cohort import select_case_observations
from visitrisk.operators.history import History
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.time_windows import (
    aggregate_days_in_windows,
    aggregate_facts_in_window,
)
from visitrisk.sources.scratch import materialize

HORIZON_MONTHS = (1, 3, 6, 12, 24)


def _aggregate_follow_up(
    history: History, facts: DataFrame, months: int, *measures: Column
) -> DataFrame:
    return aggregate_facts_in_window(
        history.visits(),
        facts,
        anchor="visit_end_date",
        window=follow_up_window("visit_end_date", months),
        measures=measures,
        how="left",
    )


def _with_first_outcome(history: History, months: int) -> DataFrame:
    outcome_dates = history.outcome_diagnoses().select("person_id", "fact_date")
    return _aggregate_follow_up(
        history, outcome_dates, months, F.min("first_date").alias("first_outcome")
    )


def build_outcome_labels(history: History) -> DataFrame:
    """Whether self-harm or suicide follows each visit, and how many days after discharge."""
    return _with_first_outcome(history, history.study.follow_up_months).select(
        "visit_id",
        "person_id",
        col("first_outcome").isNotNull().cast("smallint").alias("outcome"),
        datediff("first_outcome", "visit_end_date").alias("days_to_outcome"),
    )


def compute_outcome_rates(
    history: History, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute the outcome rate per discharge year and follow-up horizon in months."""
    is_within_horizon = col("first_outcome") < add_months("visit_end_date", "months")
    return (
        _with_first_outcome(history, max(horizons))
        .withColumn("months", explode(lit(list(horizons))))
        .groupBy(year("visit_end_date").alias("end_year"), "months")
        .agg(count("*").alias("visits"), count_if(is_within_horizon).alias("positives"))
        .withColumn("rate", col("positives") / col("visits"))
    )


def label_outcomes_by_record_date(history: History) -> DataFrame:
    """Label outcomes by case observation and death dates, alongside the standard diagnosis-dated label."""
    tables, study = history.tables, history.study
    suicides = tables.death.where(study.is_suicide("cause_concept_id"))

    def select_facts(df: DataFrame, date_col: str, evidence_type: str) -> DataFrame:
        return df.select(
            "person_id",
            col(date_col).alias("fact_date"),
            lit(evidence_type).alias("evidence"),
        )

    facts = (
        select_facts(
            select_case_observations(tables.observation, study),
            "observation_date",
            "self_harm",
        )
        .union(select_facts(suicides, "death_date", "suicide"))
        .union(select_facts(history.outcome_diagnoses(), "fact_date", "standard"))
    )
    evidence_types = ["self_harm", "suicide", "standard"]
    evidence_flags = [
        bool_or(col("evidence") == name).alias(name) for name in evidence_types
    ]
    return (
        _aggregate_follow_up(history, facts, study.follow_up_months, *evidence_flags)
        .fillna(False, subset=evidence_types)
        .select(
            "visit_id",
            "self_harm",
            "suicide",
            (col("self_harm") | col("suicide")).cast("smallint").alias("own_outcome"),
            col("standard").cast("smallint").alias("standard_outcome"),
        )
    )


def get_outcome_confirmation_times(history: History) -> DataFrame:
    """Return each visit with ``known_at``, the earliest load time of outcome evidence, or null if none."""
    evidence_by_day = history.outcome_diagnoses().groupBy("person_id", "fact_date")
    confirmation_times = aggregate_days_in_windows(
        history.visits(),
        evidence_by_day.agg(F.min("loaded_at").alias("loaded_at")),
        anchor=["visit_end_date"],
        windows=[follow_up_window("visit_end_date", history.study.follow_up_months)],
        measures=[F.min("loaded_at").alias("known_at")],
    )
    return confirmation_times.select("visit_id", "person_id", "known_at")


@dataclass(frozen=True)
class OutcomeEvidence:
    """Reference data for identifying outcome diagnoses, materialized once and reused across batches."""

    history: History
    case_visits: DataFrame

    @classmethod
    def store(cls, history: History) -> "OutcomeEvidence":
        tables, study = history.tables, history.study
        labels = tables.observation.select(
            "visit_occurrence_id", "observation_source_value"
        )
        labels = materialize(
            labels.where(study.is_case("observation_source_value")).distinct(), "labels"
        )
        suicides = tables.death.select("person_id", "cause_concept_id").where(
            study.is_suicide("cause_concept_id")
        )
        materialized_tables = tables.replacing(
            observation=labels, death=materialize(suicides, "suicides")
        )
        case_visits = tables.visit_occurrence.join(
            labels, "visit_occurrence_id", "left_semi"
        )
        return cls(
            replace(history, tables=materialized_tables),
            materialize(case_visits, "case-visits"),
        )

    def history_of(self, diagnoses: DataFrame) -> History:
        """Build the history for a batch of diagnoses, restricting the cohort to the batch's patients.

        Any visit qualifies for a patient who died by suicide, so the full visit table is read only
        for batches containing such a patient. Other batches use only the materialized case visits.
        """
        history, visits = self.history, self.case_visits
        suicide_patient_diagnoses = lookup_join(
            diagnoses, history.suicides(), ["person_id"], "left_semi"
        )
        if not suicide_patient_diagnoses.isEmpty():
            visit_ids = suicide_patient_diagnoses.select(
                "visit_occurrence_id"
            ).distinct()
            additional_visits = history.tables.visit_occurrence.join(
                visit_ids, "visit_occurrence_id", "left_semi"
            )
            visits = visits.unionByName(additional_visits).distinct()
        return History(
            history.tables.replacing(
                condition_occurrence=diagnoses, visit_occurrence=visits
            ),
            lookup_join(
                history.cohort,
                diagnoses.select("person_id").distinct(),
                ["person_id"],
                "left_semi",
            ),
            history.study,
        )
