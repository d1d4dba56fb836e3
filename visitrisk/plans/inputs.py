"""Shared inputs for the built-in queries, read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.catalogue import Catalogue
from visitrisk.operators.export import parse_lines, typed_rows
from visitrisk.operators.history import History
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import SITE_CONDITIONS, SITE_DRUGS
from visitrisk.sources.tables import ClinicalTables, FolderSource
from visitrisk.study import Study

SITE_CATALOGUE = Catalogue(SITE_DRUGS, SITE_CONDITIONS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderSource(spark, data_dir).read(name)


def read_clinical_tables(spark: SparkSession, data_dir: str) -> ClinicalTables:
    return ClinicalTables.read(FolderSource(spark, data_dir))


def history(spark: SparkSession, data_dir: str, study: Study = Study()) -> History:
    return History.of_cohort(read_clinical_tables(spark, data_dir), study)


def read_mappings(spark: SparkSession, data_dir: str) -> Mappings:
    return Mappings.read(FolderSource(spark, data_dir))


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_rows(parse_lines(table(spark, data_dir, "extraction")))
