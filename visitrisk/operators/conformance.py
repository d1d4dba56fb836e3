"""Validate that a database has the tables and columns required by the extraction.

Both checks take column metadata like ``information_schema.columns`` and match names exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")

# Every column that the extraction reads, by table.
COLUMNS_READ = {
    "person": ("person_id", "gender_concept_id", "year_of_birth"),
    "visit_occurrence": (
        "visit_occurrence_id",
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_end_date",
    ),
    "condition_occurrence": (
        "person_id",
        "visit_occurrence_id",
        "condition_source_value",
        "condition_start_date",
    ),
    "observation": ("visit_occurrence_id", "observation_source_value"),
    "death": ("person_id", "cause_source_value", "cause_concept_id"),
    "drug_exposure": ("person_id", "drug_concept_id"),
    "concept": ("concept_id", "concept_name", "concept_code"),
}

# Columns that must exist in at least one table of a partner's database to pass the quick check.
REQUIRED_COLUMNS = (
    "person_id",
    "visit_occurrence_id",
    "observation_source_value",
    "year_of_birth",
    "concept_name",
    "visit_concept_id",
    "visit_start_date",
    "visit_end_date",
    "condition_source_value",
    "condition_start_date",
    "cause_source_value",
    "cause_concept_id",
)


def _in_user_schema() -> Column:
    return ~col("table_schema").isin(*SYSTEM_SCHEMAS)


def check_databases(column_metadata: DataFrame) -> DataFrame:
    """Quick check: for each database, list the required tables and columns missing from all its user schemas."""

    def find_missing(column: str, required: Sequence[str]) -> Column:
        is_match = _in_user_schema() & col(column).isin(*required)
        found = collect_set(when(is_match, col(column)))
        return sort_array(array_except(lit(list(required)), found))

    return (
        column_metadata.groupBy("table_catalog")
        .agg(
            find_missing("table_name", list(COLUMNS_READ)).alias("missing_tables"),
            find_missing("column_name", REQUIRED_COLUMNS).alias("missing_columns"),
        )
        .withColumn(
            "all_present", size("missing_tables") + size("missing_columns") == 0
        )
    )


def check_schemas(column_metadata: DataFrame) -> DataFrame:
    """Strict check: for each schema, list the ``COLUMNS_READ`` columns missing from their expected table.

    Schemas without any clinical table are not part of the study and are skipped.
    """
    required = array(
        *[
            struct(lit(table).alias("table_name"), lit(column).alias("column_name"))
            for table, columns in COLUMNS_READ.items()
            for column in columns
        ]
    )
    table_column = struct("table_name", "column_name")
    has_table = array_contains("tables", col("table_name"))
    return (
        column_metadata.where(_in_user_schema() & col("table_name").isin(*COLUMNS_READ))
        .groupBy("table_catalog", "table_schema")
        .agg(
            collect_set("table_name").alias("tables"),
            collect_set(
                when(array_contains(required, table_column), table_column)
            ).alias("found"),
        )
        .select("*", inline(array_except(required, "found")))
        .withColumn(
            "problem", when(has_table, "missing_column").otherwise("missing_table")
        )
        .drop("tables", "found")
    )
