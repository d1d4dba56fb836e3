"""Parse a hospital's flat-file export and build the cohort and feature matrix from it.

Each line contains a visit with one diagnosis, observation and drug, all dated by the line's
``condition_start_date``. Unlike in the database pipeline, no age filter is applied.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from visitrisk.catalogue import Catalogue
from visitrisk.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from visitrisk.functions.flag_sets import FlagSet
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.lookups import with_condition_flags, with_drug_flags
from visitrisk.operators.matrix import Matrix, with_visit_features, build_flag_sets
from visitrisk.operators.partitions import repartition_small_input
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import EXPORT_FIELDS
from visitrisk.study import Study

HEADER_PREFIX = "visit_id\t"
# Validation regex for each data type; string fields accept any value.
FIELD_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,4}",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
VISIT_FIELDS = (
    "visit_id",
    "person_id",
    "gender",
    "year_of_birth",
    "observation",
    "healthcare_concept_id",
    "visit_start_date",
    "visit_end_date",
)
HISTORY_FIELDS = (
    "person_id",
    "observation",
    "healthcare_concept_id",
    "condition_icd_code",
    "condition_start_date",
    "atc",
    "death_cause_concept_id",
)

# Sentinel used as the invalid field name when a line has the wrong number of fields.
_WHOLE_LINE = "*"


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign each raw line a ``status`` (``skipped``, ``good`` or ``bad``) and cast valid lines' fields.

    Empty lines and headers are skipped. A malformed line gets a ``reason`` and, unless the field
    count is wrong, the name of its first invalid ``field``. Spark's CSV reader is not used because
    it is more lenient than the format allows: it would accept ``2016-3-9`` as a date.
    """
    line = col("line")
    invalid_field = col("_bad_field")
    date_fields = [
        name for name, data_type in EXPORT_FIELDS.items() if data_type == "date"
    ]
    status = (
        when((line == "") | line.startswith(HEADER_PREFIX), "skipped")
        .when(invalid_field.isNull(), "good")
        .otherwise("bad")
    )
    reason = (
        when(invalid_field == _WHOLE_LINE, "field_count")
        .when(invalid_field.isin(date_fields), "bad_date")
        .when(invalid_field.isNotNull(), "bad_integer")
    )
    typed_cols = [
        when(
            invalid_field.isNull(), F.expr(f"{data_type}(nullif(_texts[{index}], ''))")
        ).alias(name)
        for index, (name, data_type) in enumerate(EXPORT_FIELDS.items())
    ]
    return (
        repartition_small_input(raw_lines)
        .withColumn("_texts", _evaluate_once(split(line, "\t")))
        .withColumn("_bad_field", _evaluate_once(_first_invalid_field()))
        .select(
            *raw_lines.columns,
            status.alias("status"),
            reason.alias("reason"),
            nullif(invalid_field, lit(_WHOLE_LINE)).alias("field"),
            *typed_cols,
        )
    )


def _first_invalid_field() -> Column:
    when_clauses = [f"WHEN size(_texts) != {len(EXPORT_FIELDS)} THEN '{_WHOLE_LINE}'"]
    for index, (name, data_type) in enumerate(EXPORT_FIELDS.items()):
        if data_type in FIELD_PATTERNS:
            raw_value = f"_texts[{index}]"
            is_valid = rf"{raw_value} RLIKE r'\A{FIELD_PATTERNS[data_type]}\z'"
            if data_type == "date":
                is_valid += f" AND try_cast({raw_value} AS date) IS NOT NULL"
            when_clauses.append(
                f"WHEN {raw_value} != '' AND NOT ({is_valid}) THEN '{name}'"
            )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that predicate pushdown does not re-evaluate it."""
    return explode(array(expr))


def typed_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed rows, without deduplicating them."""
    return parsed_lines.where(col("status") == "good").select("line_id", *EXPORT_FIELDS)


def unreadable_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text."""
    malformed_lines = parsed_lines.where(col("status") == "bad")
    return malformed_lines.select("line_id", "file_name", "reason", "field", "line")


def is_event(study: Study) -> Column:
    """Return whether a typed row records self-harm at an emergency visit."""
    return study.is_case("observation") & study.is_emergency("healthcare_concept_id")


def parse_event_rows(raw_lines: DataFrame, study: Study = Study()) -> DataFrame:
    """Return the typed event rows, parsing only the raw lines that contain a case label."""
    has_case_label = reduce(
        or_, [col("line").contains(label) for label in study.case_labels]
    )
    return typed_rows(parse_lines(raw_lines.where(has_case_label))).where(
        is_event(study)
    )


def export_cohort(raw_lines: DataFrame, study: Study = Study()) -> DataFrame:
    """Extract distinct cohort visits from raw lines. Conflicting lines for a visit remain separate rows."""
    return build_cohort_from_rows(parse_event_rows(raw_lines, study), study)


def build_cohort_from_rows(df: DataFrame, study: Study = Study()) -> DataFrame:
    """Build the same cohort as :func:`export_cohort` from rows that are already typed."""
    return (
        df.where(is_event(study) & study.in_period("visit_end_date"))
        .select(*VISIT_FIELDS)
        .distinct()
    )


def find_conflicting_visits(df: DataFrame) -> DataFrame:
    """Return visits whose typed rows conflict, with the conflicting ``fields`` and the number of ``lines``."""
    compared_cols = (
        "person_id",
        "gender",
        "year_of_birth",
        "visit_start_date",
        "visit_end_date",
    )
    # Wrap each field in a struct so that null counts as a distinct value in min and max.
    conflict_exprs = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in compared_cols
    ]
    return (
        df.where("visit_id IS NOT NULL")
        .groupBy("visit_id")
        .agg(
            array_compact(array(*conflict_exprs)).alias("fields"),
            count("*").alias("lines"),
        )
        .where(size("fields") > 0)
    )


def get_export_history(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return all typed rows for the cohort's patients."""
    return lookup_join(
        df, cohort.select("person_id").distinct(), ["person_id"], "left_semi"
    )


def _aggregate_patient_days(
    history: DataFrame, mappings: Mappings, catalogue: Catalogue, study: Study
) -> DataFrame:
    """Aggregate event, outcome, drug and condition flags to one row per patient and date."""
    drug_flags, condition_flags = build_flag_sets(catalogue)
    observation_flags = FlagSet("observed", catalogue.conditions)
    is_outcome = study.is_case("observation") | study.is_suicide(
        "death_cause_concept_id"
    )
    df = history.where("condition_start_date IS NOT NULL")
    df = with_drug_flags(df, mappings.drug_map, drug_flags)
    df = with_condition_flags(
        df, "condition_icd_code", mappings.condition_map, condition_flags
    )
    df = with_condition_flags(
        df, "observation", mappings.condition_map, observation_flags
    )
    return df.groupBy("person_id", col("condition_start_date").alias("fact_date")).agg(
        bool_or(is_event(study)).alias("is_event"),
        bool_or(is_outcome).alias("is_outcome"),
        *drug_flags.union(),
        *condition_flags.union(observation_flags),
    )


def build_export_matrix(
    df: DataFrame,
    cohort: DataFrame,
    mappings: Mappings,
    catalogue: Catalogue,
    study: Study = Study(),
) -> Matrix:
    """Build the study's feature matrix from an export's typed rows."""
    patient_days = _aggregate_patient_days(
        get_export_history(df, cohort), mappings, catalogue, study
    )
    id_cols = (
        "visit_id",
        "person_id",
        "observation",
        "visit_start_date",
        "visit_end_date",
    )
    return Matrix(
        with_visit_features(cohort, patient_days, build_flag_sets(catalogue), study),
        catalogue,
        id_cols,
    )


def summarize_patient_records(
    df: DataFrame,
    cohort: DataFrame,
    mappings: Mappings,
    catalogue: Catalogue,
    study: Study = Study(),
) -> DataFrame:
    """Return one row per patient with counts of dated conditions and drugs, and event and outcome dates."""
    drug_flags, condition_flags = build_flag_sets(catalogue)
    summaries = (
        _aggregate_patient_days(
            get_export_history(df, cohort), mappings, catalogue, study
        )
        .groupBy("person_id")
        .agg(
            F.sum(condition_flags.size()).alias("n_conditions"),
            F.sum(drug_flags.size()).alias("n_drugs"),
            collect_sorted_set(F.expr("if(is_event, fact_date, NULL)")).alias(
                "event_dates"
            ),
            collect_sorted_set(F.expr("if(is_outcome, fact_date, NULL)")).alias(
                "outcome_dates"
            ),
        )
    )
    patients = cohort.select("person_id").dropna().distinct()
    return (
        patients.join(summaries, "person_id", "left")
        .fillna(0, subset=["n_conditions", "n_drugs"])
        .withColumns(
            {
                name: coalesce_to_empty_array(name)
                for name in ("event_dates", "outcome_dates")
            }
        )
    )
