"""Schema checks and data quality reports for partner databases, run before any study logic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from visitrisk.jobs.load import load_store
from visitrisk.jobs.schema_check import format_report_lines
from visitrisk.operators import conformance, data_quality
from visitrisk.operators.cohort import select_cohort
from visitrisk.plans import inputs
from visitrisk.sources.scratch import create_scratch_folder
from visitrisk.sources.tables import ClinicalTables, FolderSource
from visitrisk.study import Study

logger = logging.getLogger(__name__)


def check_database_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required tables and columns missing from each partner database."""
    findings = conformance.check_databases(
        inputs.table(spark, data_dir, "schema_columns")
    )
    if logger.isEnabledFor(logging.INFO):
        for line in format_report_lines(findings):
            logger.info(line)
    return findings


def check_schema_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns required by the extraction, per schema and table."""
    return conformance.check_schemas(inputs.table(spark, data_dir, "schema_columns"))


def clinical_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clinical tables into a store and count rows and patients per table and year."""
    store = load_store(
        FolderSource(spark, data_dir), create_scratch_folder(spark, "store")
    )
    return data_quality.count_rows_per_year(ClinicalTables.read(store))


def source_integrity_report(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report broken foreign keys and missing dates that would silently drop visits, history or outcomes."""
    return data_quality.build_integrity_report(
        inputs.read_clinical_tables(spark, data_dir), study
    )


def death_causes(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count deaths by cause, in the whole database and in the cohort."""
    tables = inputs.read_clinical_tables(spark, data_dir)
    return data_quality.count_deaths_by_cause(
        tables.death, select_cohort(tables, study)
    )
