"""Data quality reports on the clinical tables: row counts, referential integrity and causes of death."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from visitrisk.functions.dates import year_or_zero
from visitrisk.functions.measures import total
from visitrisk.sources.schemas import CLINICAL_SCHEMAS, RECORD_DATE_COLUMNS
from visitrisk.sources.tables import ClinicalTables
from visitrisk.study import Study

# Corrects a cause of death that a registry delivers with an encoding error (UTF-8 decoded as Latin-1).
CAUSE_CORRECTIONS = {"SuÃ¯cidis i autolesions": "Suicidis i autolesions"}


def count_rows_per_year(tables: ClinicalTables) -> DataFrame:
    """Count rows and distinct patients per table and year. Rows without a date go under year 0."""

    def select_year_and_person(table_name: str) -> DataFrame:
        year = (
            year_or_zero(RECORD_DATE_COLUMNS[table_name])
            if table_name in RECORD_DATE_COLUMNS
            else lit(0)
        )
        person_id = (
            col("person_id")
            if "person_id" in CLINICAL_SCHEMAS[table_name]
            else lit(None)
        )
        return getattr(tables, table_name).select(
            lit(table_name).alias("table_name"),
            year.alias("year"),
            person_id.alias("person_id"),
        )

    return (
        reduce(DataFrame.union, map(select_year_and_person, CLINICAL_SCHEMAS))
        .groupBy("table_name", "year")
        .agg(count("*").alias("n"), count_distinct("person_id").alias("persons"))
    )


def count_deaths_by_cause(death: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count distinct patients per cause of death, overall and within the cohort."""
    cohort_patients = (
        cohort.select("person_id").distinct().withColumn("in_cohort", lit(True))
    )
    return (
        death.select(
            "person_id",
            col("cause_source_value").alias("death_cause"),
            "cause_concept_id",
        )
        .replace(CAUSE_CORRECTIONS, subset="death_cause")
        .distinct()
        .join(cohort_patients, "person_id", "left")
        .groupBy("death_cause", "cause_concept_id")
        .agg(count("*").alias("persons"), count("in_cohort").alias("cohort_persons"))
    )


def build_integrity_report(tables: ClinicalTables, study: Study = Study()) -> DataFrame:
    """Return the number of checked and failing rows for each integrity check.

    Foreign keys are validated on per-key counts rather than with row-level joins, so hot keys and
    large numbers of null keys do not cause skew.
    """
    missing_birth_year_count = _count_failures(col("year_of_birth").isNull(), lit(1))
    reports = [
        _build_check_report(
            tables.person,
            {"person_no_birth_year": (count("*"), missing_birth_year_count)},
        ),
        _check_visits(tables),
        _check_visit_integrity(tables, study),
        _check_drug_concepts(tables),
        _check_duplicate_deaths(tables),
    ]
    return reduce(DataFrame.union, reports)


def _count_failures(is_failure: Column, row_count: Column) -> Column:
    return total(when(is_failure, row_count))


def _build_check_report(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per check by evaluating its (checked, failing) aggregate expressions."""
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            checked.alias("checked"),
            failing.alias("failing"),
        )
        for name, (checked, failing) in checks.items()
    ]
    return df.agg(array(*check_structs).alias("checks")).select(inline("checks"))


def _check_visits(tables: ClinicalTables) -> DataFrame:
    start = col("visit_start_date")
    end = col("visit_end_date")
    counts_by_person = tables.visit_occurrence.groupBy("person_id").agg(
        count("*").alias("n"),
        count_if(start.isNull() | end.isNull()).alias("undated"),
        count_if(end < start).alias("reversed"),
    )
    known_persons = tables.person.select("person_id", lit(True).alias("known"))
    return _build_check_report(
        counts_by_person.join(known_persons, "person_id", "left"),
        {
            "visit_unknown_person": (
                total("n"),
                _count_failures(col("known").isNull(), col("n")),
            ),
            "visit_no_date": (total("n"), total("undated")),
            "visit_ends_before_start": (total("n"), total("reversed")),
        },
    )


def _check_visit_integrity(tables: ClinicalTables, study: Study) -> DataFrame:
    visit_key, one = "visit_occurrence_id", lit(1)
    missing_date_flag = (
        col("condition_start_date").isNull().cast("int").alias("undated")
    )
    case_flag = study.is_case("observation_source_value").cast("int").alias("labels")
    visit_references = [
        tables.visit_occurrence.select(visit_key, "person_id", one.alias("visits")),
        tables.condition_occurrence.select(
            visit_key, "person_id", one.alias("diagnoses"), missing_date_flag
        ),
        tables.observation.select(
            visit_key, "person_id", one.alias("observations"), case_flag
        ),
    ]
    sum_exprs = [
        total(name).alias(name)
        for name in ("visits", "diagnoses", "undated", "observations", "labels")
    ]
    is_orphan = col("visits") == 0
    diagnosis_count = col("diagnoses")
    counts_by_visit = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            visit_references,
        )
        .groupBy(visit_key, "person_id")
        .agg(*sum_exprs)
        .groupBy(visit_key)
        .agg(
            *sum_exprs,
            _count_failures(is_orphan, diagnosis_count).alias("not_the_owners")
        )
    )
    is_undiagnosed_case = (col("labels") > 0) & (diagnosis_count == 0)
    return _build_check_report(
        counts_by_visit,
        {
            "case_visit_no_condition": (
                total("visits"),
                _count_failures(is_undiagnosed_case, col("visits")),
            ),
            "condition_no_date": (total(diagnosis_count), total("undated")),
            "condition_no_visit": (
                total(diagnosis_count),
                _count_failures(is_orphan, diagnosis_count),
            ),
            "condition_other_person": (
                total(diagnosis_count),
                _count_failures(~is_orphan, col("not_the_owners")),
            ),
            "observation_no_visit": (
                total("observations"),
                _count_failures(is_orphan, col("observations")),
            ),
        },
    )


def _check_drug_concepts(tables: ClinicalTables) -> DataFrame:
    concepts = tables.concept.where(col("concept_id") != 0)
    counts_by_concept = tables.drug_exposure.groupBy("drug_concept_id").agg(
        count("*").alias("n")
    )
    return _build_check_report(
        counts_by_concept.join(
            concepts, col("drug_concept_id") == col("concept_id"), "left"
        ),
        {
            "drug_no_concept": (
                total("n"),
                _count_failures(col("concept_id").isNull(), col("n")),
            )
        },
    )


def _check_duplicate_deaths(tables: ClinicalTables) -> DataFrame:
    counts_by_person = tables.death.groupBy("person_id").agg(count("*").alias("n"))
    duplicate_count = _count_failures(col("n") > 1, col("n"))
    return _build_check_report(
        counts_by_person, {"death_repeated_person": (total("n"), duplicate_count)}
    )
