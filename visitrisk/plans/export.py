"""Queries that parse a hospital's flat-file export and build the study matrix from it."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.jobs.extract import extract_export, quarantine
from visitrisk.operators import export
from visitrisk.operators.lookups import build_catalogue
from visitrisk.plans import inputs
from visitrisk.session import run_concurrently
from visitrisk.sources.scratch import materialize, create_scratch_folder
from visitrisk.study import Study


def extraction_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's well-formed lines into typed rows."""
    return inputs.read_export_rows(spark, data_dir)


def extraction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their rejection reason, to send to the hospital."""
    parsed = export.parse_lines(inputs.table(spark, data_dir, "extraction"))
    output_dir = create_scratch_folder(spark, "quarantine")
    return quarantine(export.unreadable_lines(parsed), f"{output_dir}/unreadable_lines")


def extraction_cohort_visits(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the export's self-harm emergency visits that ended in the study period."""
    return export.export_cohort(inputs.table(spark, data_dir, "extraction"), study)


def extraction_visit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with conflicting values across lines, which would be duplicated in the cohort."""
    return export.find_conflicting_visits(inputs.read_export_rows(spark, data_dir))


def extraction_patient_collection(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize conditions, drugs, event dates and outcome dates per patient in the export cohort."""
    mappings = inputs.read_mappings(spark, data_dir)
    export_rows, cohort, catalogue = run_concurrently(
        spark,
        lambda: materialize(
            inputs.read_export_rows(spark, data_dir).select(*export.HISTORY_FIELDS),
            "export",
        ),
        lambda: materialize(extraction_cohort_visits(spark, data_dir, study), "cohort"),
        lambda: build_catalogue(mappings),
    )
    return export.summarize_patient_records(
        export_rows, cohort, mappings, catalogue, study
    )


def extraction_to_matrix(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the study matrix for a hospital that provides flat files instead of database access.

    Drugs take the date of their own export line, and minors are not filtered out. This runs the full
    extraction job, which also writes the dense matrix, its catalogue, and the quarantined lines and codes.
    """
    lines = inputs.table(spark, data_dir, "extraction")
    output_dir = create_scratch_folder(spark, "matrix")
    return extract_export(
        lines, inputs.read_mappings(spark, data_dir), output_dir, study
    ).matrix
