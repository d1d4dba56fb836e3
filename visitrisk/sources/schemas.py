"""Schemas for all inputs, with columns in table order."""

from collections.abc import Mapping

CLINICAL_SCHEMAS = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
        "person_source_value": "string",
    },
    "visit_occurrence": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_concept_id": "bigint",
        "visit_start_date": "date",
        "visit_end_date": "date",
        "loaded_at": "timestamp",
    },
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "condition_start_date": "date",
        "condition_source_value": "string",
        "provider_id": "bigint",
        "loaded_at": "timestamp",
    },
    "observation": {
        "observation_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "observation_date": "date",
        "observation_source_value": "string",
        "value_as_string": "string",
        "loaded_at": "timestamp",
    },
    "death": {
        "person_id": "bigint",
        "death_date": "date",
        "cause_concept_id": "bigint",
        "cause_source_value": "string",
        "loaded_at": "timestamp",
    },
    "drug_exposure": {
        "drug_exposure_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "days_supply": "int",
        "loaded_at": "timestamp",
    },
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "concept_code": "string",
    },
}

# The column holding the record date in each clinical table.
RECORD_DATE_COLUMNS = {
    "visit_occurrence": "visit_start_date",
    "condition_occurrence": "condition_start_date",
    "observation": "observation_date",
    "death": "death_date",
    "drug_exposure": "drug_exposure_start_date",
}

# Predictor columns of the condition mapping, grouped into five families by prefix.
CONDITION_MAP_COLUMNS = (
    "mdx_var1",
    "mdx_var2",
    "mdx_var3",
    "ecd_var1",
    "ccs_var1",
    "ccs_var2",
    "kes_var1",
    "kes_var2",
    "kes_var3",
    "pai_var1",
    "pai_var2",
)

# Record schema for flat export files.
EXPORT_FIELDS = {
    "visit_id": "bigint",
    "person_id": "bigint",
    "gender": "string",
    "year_of_birth": "int",
    "observation": "string",
    "healthcare_concept_id": "bigint",
    "visit_start_date": "date",
    "visit_end_date": "date",
    "condition_icd_code": "string",
    "condition_start_date": "date",
    "atc": "string",
    "death_cause_concept_id": "bigint",
}

SITE_DRUGS = tuple(f"drug_{number:02}" for number in range(1, 21))
SITE_CONDITIONS = tuple(f"cond_{number:02}" for number in range(1, 61))

TABLE_SCHEMAS = {
    **CLINICAL_SCHEMAS,
    "drug_map": {"line_no": "bigint", "atc_code": "string", "pred_vars_1": "string"},
    "condition_map": {
        "line_no": "bigint",
        "icd_system": "string",
        "icd_code": "string",
        **dict.fromkeys(CONDITION_MAP_COLUMNS, "string"),
    },
    "extraction": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "site_matrix": {
        "row_id": "bigint",
        "site": "string",
        "screen_risk": "double",
        "sex": "bigint",
        "age": "bigint",
        "events": "bigint",
        **dict.fromkeys(SITE_DRUGS + SITE_CONDITIONS, "smallint"),
        "outcome": "smallint",
    },
    "site_patient": {"row_id": "bigint", "patient_id": "bigint"},
    "schema_columns": dict.fromkeys(
        ("table_catalog", "table_schema", "table_name", "column_name"), "string"
    ),
}

# Columns that only some jobs read. A source may omit these; all others are required.
OPTIONAL_COLUMNS = frozenset(
    {
        "person_source_value",
        "provider_id",
        "observation_date",
        "value_as_string",
        "death_date",
        "drug_exposure_start_date",
        "days_supply",
        "domain_id",
        "loaded_at",
        "screen_risk",
        "outcome",
    }
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
