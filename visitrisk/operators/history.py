"""The coded history of the cohort's patients in the clinical database.

The study derives all dates from diagnoses. An observation takes the dates of its visit's
diagnoses, while a patient's drugs and cause of death take the dates of all their diagnoses.
Joining these tables directly would cause fan-out, so each is first aggregated to one row per visit
or per patient and then joined to the diagnoses.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, concat, explode, lit

from visitrisk.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from visitrisk.operators.cohort import (
    deduplicate_visits,
    select_labelled_visits,
    select_cohort,
)
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.lookups import (
    get_dispensings_with_atc,
    with_condition_predictors,
    with_drug_predictor,
)
from visitrisk.sources.scratch import materialize
from visitrisk.sources.tables import ClinicalTables
from visitrisk.study import Study

DIAGNOSIS_COLUMNS = (
    "condition_occurrence_id",
    "person_id",
    "visit_id",
    "healthcare_concept_id",
    "condition_icd_code",
    "condition_start_date",
)


@dataclass(frozen=True)
class History:
    """Study-specific views of the clinical tables, restricted to the patients in ``cohort``."""

    tables: ClinicalTables
    cohort: DataFrame
    study: Study

    @classmethod
    def of_cohort(cls, tables: ClinicalTables, study: Study = Study()) -> "History":
        """Select and materialize the cohort, since nearly every downstream step reads it."""
        return cls(tables, materialize(select_cohort(tables, study), "cohort"), study)

    def visits(self) -> DataFrame:
        return deduplicate_visits(self.cohort)

    def patients(self) -> DataFrame:
        return self.cohort.select("person_id", "year_of_birth").distinct()

    def suicides(self) -> DataFrame:
        """Return one row per ``person_id`` who died by suicide, with a ``suicide`` flag for left joins."""
        deaths = self.tables.death.where(self.study.is_suicide("cause_concept_id"))
        return deaths.select("person_id").distinct().withColumn("suicide", lit(True))

    def diagnoses(
        self, per_visit: DataFrame | None = None, per_patient: DataFrame | None = None
    ) -> DataFrame:
        """Return the patients' diagnoses from known visits, in any care setting, at which they were adults.

        ``per_visit`` and ``per_patient`` must have at most one row per ``visit_id`` and ``person_id``
        respectively. Their columns are added without an extra shuffle of the diagnoses.
        """
        patients = self.patients()
        visits = self.tables.visit_occurrence.selectExpr(
            "visit_occurrence_id AS visit_id",
            "visit_concept_id AS healthcare_concept_id",
            "visit_start_date",
        )
        if per_visit is not None:
            visits = visits.join(per_visit, "visit_id", "left")
        if per_patient is not None:
            patients = patients.join(per_patient, "person_id", "left")
        diagnoses = self.tables.condition_occurrence.withColumnsRenamed(
            {
                "visit_occurrence_id": "visit_id",
                "condition_source_value": "condition_icd_code",
            }
        )
        diagnoses = lookup_join(diagnoses, patients, ["person_id"])
        return lookup_join(diagnoses, visits, ["visit_id"]).where(
            self.study.is_adult("visit_start_date")
        )

    def dated_diagnoses(
        self, per_visit: DataFrame | None = None, per_patient: DataFrame | None = None
    ) -> DataFrame:
        """Return the :meth:`diagnoses` with a non-null start date, renamed to ``fact_date``."""
        diagnoses = self.diagnoses(per_visit, per_patient).where(
            "condition_start_date IS NOT NULL"
        )
        return diagnoses.withColumnRenamed("condition_start_date", "fact_date")

    def condition_facts(self, condition_map: DataFrame) -> DataFrame:
        """Return the predictors mapped from each diagnosis's code and from its visit's observations.

        The columns are ``person_id``, ``fact_date`` and ``predictor``; rows are not deduplicated.
        """
        observations = self.tables.observation.withColumnRenamed(
            "visit_occurrence_id", "visit_id"
        )
        observation_predictors = (
            with_condition_predictors(
                observations, "observation_source_value", condition_map
            )
            .withColumn("predictor", explode("predictors"))
            .groupBy("visit_id")
            .agg(collect_set("predictor").alias("observed"))
        )
        diagnoses = self.dated_diagnoses(per_visit=observation_predictors)
        predictor = explode(
            concat(
                coalesce_to_empty_array("predictors"),
                coalesce_to_empty_array("observed"),
            )
        )
        return with_condition_predictors(
            diagnoses, "condition_icd_code", condition_map
        ).select("person_id", "fact_date", predictor.alias("predictor"))

    def patient_drugs(self, drug_map: DataFrame) -> DataFrame:
        """Return ``drugs``, the sorted predictors of all dispensed drugs, for each patient who has any."""
        mapped_dispensings = with_drug_predictor(self.dispensings(), drug_map).dropna(
            subset="drug"
        )
        return mapped_dispensings.groupBy("person_id").agg(
            collect_sorted_set("drug").alias("drugs")
        )

    def drug_facts(self, drug_map: DataFrame) -> DataFrame:
        """Return one row for each combination of a patient's drug predictors and diagnosis dates."""
        diagnosis_dates = (
            self.dated_diagnoses().select("person_id", "fact_date").distinct()
        )
        return diagnosis_dates.join(self.patient_drugs(drug_map), "person_id").select(
            "person_id", "fact_date", explode("drugs").alias("predictor")
        )

    def dispensings(self) -> DataFrame:
        """Return the patients' dispensings, regardless of date, with the drug code in ``atc``."""
        patients = self.patients().select("person_id")
        return lookup_join(
            get_dispensings_with_atc(self.tables), patients, ["person_id"], "left_semi"
        )

    def is_event(self) -> Column:
        """Return whether a diagnosis is from an emergency self-harm visit. Requires the ``labelled`` column."""
        return col("labelled") & self.study.is_emergency("healthcare_concept_id")

    def event_diagnoses(self) -> DataFrame:
        """Return the dated diagnoses that define event dates."""
        labelled_visits = select_labelled_visits(self.tables.observation, self.study)
        return self.dated_diagnoses(labelled_visits).where(self.is_event())

    def outcome_diagnoses(self) -> DataFrame:
        """Return the dated diagnoses that define outcome dates."""
        labelled_visits = select_labelled_visits(self.tables.observation, self.study)
        return self.dated_diagnoses(labelled_visits, self.suicides()).where(
            "labelled OR suicide"
        )

    def outcome_dates(self) -> DataFrame:
        """Return one row per patient and outcome date, flagging its source and whether it is also an event."""
        return (
            self.outcome_diagnoses()
            .groupBy("person_id", "fact_date")
            .agg(
                bool_or(self.is_event()).alias("is_event"),
                bool_or("labelled").alias("by_label"),
                bool_or("suicide").alias("by_death"),
            )
            .fillna(False)
        )
