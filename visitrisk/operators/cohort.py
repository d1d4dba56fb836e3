"""Select the study cohort from the clinical database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from visitrisk.functions.measures import total
from visitrisk.operators.joins import lookup_join
from visitrisk.sources.tables import ClinicalTables
from visitrisk.study import Study

COHORT_COLUMNS = (
    "visit_id",
    "observation",
    "person_id",
    "gender",
    "year_of_birth",
    "visit_start_date",
    "visit_end_date",
)


def select_case_observations(observation: DataFrame, study: Study) -> DataFrame:
    """Return observations that have a case label, with ``visit_id`` and the label in ``observation``.

    A label is attributed to the visit it references, regardless of its own patient or date.
    """
    return observation.where(
        study.is_case("observation_source_value")
    ).withColumnsRenamed(
        {"visit_occurrence_id": "visit_id", "observation_source_value": "observation"}
    )


def select_labelled_visits(observation: DataFrame, study: Study) -> DataFrame:
    """Return each distinct ``visit_id`` with a case label, plus a ``labelled`` flag for use after a left join."""
    visit_ids = (
        select_case_observations(observation, study).select("visit_id").distinct()
    )
    return visit_ids.withColumn("labelled", lit(True))


def select_emergency_visits(visit_occurrence: DataFrame, study: Study) -> DataFrame:
    """Return emergency visits that ended within the study period, with their id in ``visit_id``."""
    is_eligible = study.is_emergency("visit_concept_id") & study.in_period(
        "visit_end_date"
    )
    return visit_occurrence.where(is_eligible).withColumnRenamed(
        "visit_occurrence_id", "visit_id"
    )


def filter_adult_visits(
    visits: DataFrame, person: DataFrame, concept: DataFrame, study: Study
) -> DataFrame:
    """Keep visits of known patients who were adults at visit start; add ``gender`` and ``year_of_birth``."""
    genders = concept.select(
        col("concept_id").alias("gender_concept_id"),
        col("concept_name").alias("gender"),
    )
    patients = person.select("person_id", "gender_concept_id", "year_of_birth")
    return (
        lookup_join(visits, patients, ["person_id"])
        .where(study.is_adult("visit_start_date"))
        .join(genders, "gender_concept_id", "left")
    )


def select_cohort(tables: ClinicalTables, study: Study = Study()) -> DataFrame:
    """Return adult emergency visits for self-harm, with one row per visit and distinct case label."""
    labels = select_case_observations(tables.observation, study).select(
        "visit_id", "observation"
    )
    cases = select_emergency_visits(tables.visit_occurrence, study).join(
        labels.distinct(), "visit_id"
    )
    return filter_adult_visits(cases, tables.person, tables.concept, study).select(
        *COHORT_COLUMNS
    )


def deduplicate_visits(cohort: DataFrame) -> DataFrame:
    """Return one row per cohort visit, regardless of how many labels it has."""
    return cohort.select(
        "visit_id", "person_id", "visit_start_date", "visit_end_date"
    ).distinct()


def summarize_patients(cohort: DataFrame) -> DataFrame:
    """Return each patient's cohort row count, visit count and visit date range."""
    return cohort.groupBy("person_id").agg(
        count("*").alias("matrix_rows"),
        count_distinct("visit_id").alias("visits"),
        F.min("visit_start_date").alias("first_start"),
        F.max("visit_end_date").alias("last_end"),
    )


def compute_train_test_overlap(cohort: DataFrame) -> DataFrame:
    """Count test rows by type of overlap with the training set. ``cohort`` must have a ``split`` column.

    A row-level split can put a patient, or even a visit with two labels, in both sets. The more
    leakage there is, the more the test metrics overestimate a model's accuracy on new patients.
    """
    per_visit = cohort.groupBy("person_id", "visit_id").agg(
        F.expr("bool_or(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
    )
    per_patient = per_visit.groupBy("person_id").agg(
        F.expr("bool_or(trained) AS trained"),
        F.expr("sum(if(trained, tested, 0)) AS same_visit"),
        F.expr("sum(if(trained, 0, tested)) AS other_visit"),
    )
    overlap_expr = "stack(2, 'same_visit', same_visit, if(trained, 'same_patient', 'none'), other_visit)"
    return (
        per_patient.selectExpr(f"{overlap_expr} AS (overlap, n)")
        .where("n > 0")
        .groupBy("overlap")
        .agg(F.sum("n").alias("test_rows"), count("*").alias("patients"))
    )


def compute_attrition(tables: ClinicalTables, study: Study = Study()) -> DataFrame:
    """Count the visits and patients remaining after each inclusion criterion, in one pass over the visits."""
    criteria_exprs = {
        "emergency": study.is_emergency("visit_concept_id"),
        "case_label": col("labelled"),
        "study_window": study.in_period("visit_end_date"),
        "start_year": trunc("visit_start_date", "year"),
    }
    # Pre-aggregate visits with identical criteria values before joining to the person table.
    visit_counts = (
        tables.visit_occurrence.withColumnRenamed("visit_occurrence_id", "visit_id")
        .join(select_labelled_visits(tables.observation, study), "visit_id", "left")
        .groupBy(
            "person_id", *[expr.alias(name) for name, expr in criteria_exprs.items()]
        )
        .agg(count("*").alias("n"))
    )
    patients = tables.person.select(
        "person_id", "year_of_birth", lit(True).alias("known_person")
    )
    flagged_counts = visit_counts.join(patients, "person_id", "left").withColumns(
        {"all_visits": lit(True), "adult": study.is_adult("start_year")}
    )

    criteria = (
        "all_visits",
        "known_person",
        "emergency",
        "case_label",
        "study_window",
        "adult",
    )
    is_included = lit(True)
    count_aggs = []
    steps = []
    for step, criterion in enumerate(criteria, start=1):
        is_included &= col(criterion)
        count_aggs.append(F.sum(when(is_included, col("n"))).alias(criterion))
        steps.append(
            struct(
                lit(step).alias("step"),
                lit(criterion).alias("criterion"),
                total(criterion).alias("visits"),
                count(criterion).alias("persons"),
            )
        )
    per_person = flagged_counts.groupBy("person_id").agg(*count_aggs)
    return per_person.agg(array(*steps).alias("steps")).select(inline("steps"))
