"""Streaming jobs for visits, observations and diagnoses from the clinical database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitrisk.functions.dates import to_utc_date
from visitrisk.operators.cohort import (
    COHORT_COLUMNS,
    select_case_observations,
    select_emergency_visits,
    filter_adult_visits,
)
from visitrisk.operators.follow_up import (
    OutcomeEvidence,
    get_outcome_confirmation_times,
)
from visitrisk.operators.history import History
from visitrisk.operators.lookups import get_dated_condition_predictors
from visitrisk.sources.keyed_table import KeyedTable
from visitrisk.sources.scratch import staged
from visitrisk.streaming.runner import start_foreach_batch
from visitrisk.study import Study

LATE_ARRIVAL_THRESHOLD_DAYS = 30


class CohortEnrolment:
    """Maintains the cohort table from separate streams of visits and case labels.

    Both streams are aggregated into one state row per visit, holding the visit and each label's
    earliest load time. Arrival order does not matter, duplicates add no state, and a label with an
    earlier load time corrects ``known_at``.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = Study()):
        self._folder = folder
        self._study = study
        self._table = KeyedTable(spark, f"{folder}/cohort", ["visit_id", "observation"])

    def start(
        self,
        visits: DataFrame,
        observations: DataFrame,
        person: DataFrame,
        concept: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``visits`` and ``observations`` are streams; ``person`` and ``concept`` are static."""
        study = self._study
        visit_columns = ("person_id", "visit_start_date", "visit_end_date", "loaded_at")
        emergency_visits = select_emergency_visits(visits, study).select(
            "visit_id", *visit_columns
        )
        labels = select_case_observations(observations, study).select(
            "visit_id", "observation", col("loaded_at").alias("labelled_at")
        )
        label_aggs = [
            struct(
                lit(label).alias("observation"),
                F.min(when(col("observation") == label, col("labelled_at"))).alias(
                    "labelled_at"
                ),
            )
            for label in study.case_labels
        ]
        cases = (
            emergency_visits.unionByName(
                labels.dropna(subset="visit_id"), allowMissingColumns=True
            )
            .groupBy("visit_id")
            .agg(
                *[F.max(name).alias(name) for name in visit_columns],
                array(*label_aggs).alias("labels"),
            )
            .select("*", inline("labels"))
            .dropna(subset=["loaded_at", "labelled_at"])
            .withColumn("known_at", greatest("loaded_at", "labelled_at"))
        )

        def upsert_cohort(batch_df: DataFrame, batch_id: int) -> None:
            # AQE is disabled in a stateful stream's session. Staging the batch in the caller's session
            # gives it a known size, so Spark can broadcast small batches and split skewed patient keys.
            with staged(batch_df, person.sparkSession) as staged_df:
                adult_visits = filter_adult_visits(staged_df, person, concept, study)
                self._table.upsert(
                    adult_visits.select(*COHORT_COLUMNS, "known_at"), batch_id
                )

        return start_foreach_batch(cases, self._folder, upsert_cohort, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class ConditionProfiles:
    """Maintains each patient's condition predictors and the dates they expire from the lookback window."""

    def __init__(self, spark: SparkSession, folder: str, study: Study = Study()):
        self._folder = folder
        self._study = study
        self._table = KeyedTable(
            spark, f"{folder}/profiles", ["person_id", "predictor"]
        )

    def start(
        self,
        diagnoses: DataFrame,
        condition_map: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        profiles = (
            get_dated_condition_predictors(diagnoses, condition_map)
            .groupBy("person_id", "predictor")
            .agg(
                count("*").alias("records"),
                F.min("condition_start_date").alias("first_date"),
                F.max("condition_start_date").alias("last_date"),
            )
            .withColumn(
                "expires_on", add_months("last_date", self._study.lookback_months)
            )
        )
        return start_foreach_batch(profiles, self._folder, self._table.upsert, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class OutcomeLabels:
    """Maintains outcome labels for cohort visits, setting them positive as follow-up diagnoses arrive.

    The label table is the only state. Missing visits are inserted on each start. A batch upserts only
    visits that are newly confirmed or have an earlier confirmation time, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/labels", ["visit_id"])

    def start(
        self, diagnoses: DataFrame, history: History, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. ``history`` supplies the cohort and all tables except the diagnoses."""
        spark = history.cohort.sparkSession
        evidence = OutcomeEvidence.store(history)
        unconfirmed = history.visits().withColumn(
            "known_at", lit(None).cast("timestamp")
        )
        self._write(
            unconfirmed.join(self.read(), "visit_id", "left_anti")
            if self._table.last_commit()
            else unconfirmed
        )

        def upsert_outcomes(batch_df: DataFrame, _: int) -> None:
            with staged(batch_df.drop("condition_source_value"), spark) as staged_df:
                confirmed = get_outcome_confirmation_times(
                    evidence.history_of(staged_df)
                ).dropna(subset="known_at")
                existing = self.read().select(
                    "visit_id", col("known_at").alias("stored_at")
                )
                self._write(
                    confirmed.join(existing, "visit_id").where(
                        "stored_at IS NULL OR known_at < stored_at"
                    )
                )

        return start_foreach_batch(diagnoses, self._folder, upsert_outcomes, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def _write(self, visits: DataFrame) -> None:
        commit = self._table.last_commit()
        outcome = col("known_at").isNotNull().cast("smallint")
        labels = visits.select(
            "visit_id", "person_id", outcome.alias("outcome"), "known_at"
        )
        self._table.upsert(labels, commit["version"] + 1 if commit else 0)


class MonthlyCases:
    """Counts case observations, distinct patients and late arrivals by month and label."""

    def __init__(self, spark: SparkSession, folder: str, study: Study = Study()):
        self._folder = folder
        self._study = study
        self._table = KeyedTable(spark, f"{folder}/months", ["month", "label"])

    def start(
        self, observations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        load_delay_days = datediff(to_utc_date("loaded_at"), "observation_date")
        cases = (
            select_case_observations(observations, self._study)
            .dropna(subset="observation_date")
            .select(
                trunc("observation_date", "month").alias("month"),
                col("observation").alias("label"),
                "person_id",
                (load_delay_days > LATE_ARRIVAL_THRESHOLD_DAYS).alias("is_late"),
            )
        )
        # Streaming does not support distinct counts, so count one marker row per month, label and patient.
        patient_markers = (
            cases.drop("is_late").distinct().withColumn("is_marker", lit(True))
        )
        counts = (
            cases.unionByName(patient_markers, allowMissingColumns=True)
            .groupBy("month", "label")
            .agg(
                count("is_late").alias("records"),
                count("is_marker").alias("persons"),
                count_if("is_late").alias("late"),
            )
        )
        return start_foreach_batch(counts, self._folder, self._table.upsert, interval)

    def read(self) -> DataFrame:
        return self._table.read()
