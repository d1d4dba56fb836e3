"""Queries for the curated code mappings, source code values and mapping coverage."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.jobs.extract import quarantine
from visitrisk.operators import code_quality, lookups
from visitrisk.plans import inputs
from visitrisk.sources.matrix_files import read_catalogue, write_catalogue
from visitrisk.sources.scratch import create_scratch_folder


def drug_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from ATC code to predictor."""
    return lookups.drug_lookup(inputs.table(spark, data_dir, "drug_map"))


def condition_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from coding system and diagnosis code to predictors."""
    return lookups.build_condition_lookup(
        inputs.table(spark, data_dir, "condition_map")
    )


def predictor_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue file and return its predictors with their matrix column positions."""
    output_dir = create_scratch_folder(spark, "catalogue")
    write_catalogue(
        spark,
        lookups.build_catalogue(inputs.read_mappings(spark, data_dir)),
        output_dir,
    )
    return lookups.create_catalogue_df(spark, read_catalogue(spark, output_dir))


def source_code_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct diagnosis or observation source value with its mapping join key."""
    return code_quality.summarize_distinct_texts(
        code_quality.union_coded_texts(inputs.read_clinical_tables(spark, data_dir))
    )


def code_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Set aside the diagnoses and observations with a malformed code; if ``strict``, fail on any."""
    coded_records = code_quality.union_coded_texts(
        inputs.read_clinical_tables(spark, data_dir)
    )
    output_dir = create_scratch_folder(spark, "quarantine")
    return quarantine(
        code_quality.malformed_codes(coded_records),
        f"{output_dir}/malformed_codes",
        strict,
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting mapping entries and count the records affected by each."""
    return code_quality.find_mapping_conflicts(
        inputs.read_clinical_tables(spark, data_dir),
        inputs.read_mappings(spark, data_dir),
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of coded records that map to a predictor, per table and year."""
    return code_quality.compute_mapping_coverage(
        inputs.read_clinical_tables(spark, data_dir),
        inputs.read_mappings(spark, data_dir),
    )


def top_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent unmapped codes per mapping, for curators to review."""
    tables = inputs.read_clinical_tables(spark, data_dir)
    return code_quality.rank_unmapped_codes(
        tables, inputs.read_mappings(spark, data_dir)
    )


def patients_per_predictor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per condition predictor and year, as a quick feasibility check."""
    diagnoses = inputs.table(spark, data_dir, "condition_occurrence")
    return code_quality.estimate_patients(
        diagnoses, inputs.table(spark, data_dir, "condition_map")
    )
