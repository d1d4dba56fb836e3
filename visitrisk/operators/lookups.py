"""Build code lookup tables and the predictor catalogue from the curated mappings.

Names and codes are matched exactly, without normalization; only empty values are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    element_at,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from visitrisk.catalogue import Catalogue
from visitrisk.errors import InputError
from visitrisk.functions.codes import code_key, build_mapping_key
from visitrisk.functions.flag_sets import FlagSet
from visitrisk.operators.joins import lookup_join
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import CONDITION_MAP_COLUMNS
from visitrisk.sources.tables import ClinicalTables


def _line_predictors() -> Column:
    """Return the sorted, distinct predictor names in a condition mapping row."""
    empty_values = array(lit(""), lit(None))
    return sort_array(array_except(array(*CONDITION_MAP_COLUMNS), empty_values))


def get_valid_drug_mappings(drug_map: DataFrame) -> DataFrame:
    """Return the mapping rows that have both an ATC code and a predictor."""
    valid_df = drug_map.where((col("atc_code") != "") & (col("pred_vars_1") != ""))
    return valid_df.select("line_no", "atc_code", col("pred_vars_1").alias("predictor"))


def get_valid_condition_mappings(condition_map: DataFrame) -> DataFrame:
    """Return the mapping rows that have a ``code_key``, with their possibly empty ``predictors`` array."""
    keyed_df = condition_map.withColumns(
        {
            "code_key": build_mapping_key("icd_system", "icd_code"),
            "predictors": _line_predictors(),
        }
    )
    return keyed_df.where(col("code_key").isNotNull())


def drug_lookup(drug_map: DataFrame) -> DataFrame:
    """Return one predictor per ATC code, taken from the code's first valid mapping row."""
    return (
        get_valid_drug_mappings(drug_map)
        .groupBy("atc_code")
        .agg(
            min_by("predictor", "line_no").alias("predictor"),
            F.min("line_no").alias("line_no"),
        )
    )


def build_condition_lookup(condition_map: DataFrame) -> DataFrame:
    """Explode each key's first mapping row into one row per predictor, with its first source column."""
    mapping_row = struct(
        "line_no", "predictors", array(*CONDITION_MAP_COLUMNS).alias("cells")
    )
    source_position = array_position("cells", col("predictor")).cast("int")
    return (
        get_valid_condition_mappings(condition_map)
        .groupBy("code_key")
        .agg(min_by(mapping_row, "line_no").alias("line"))
        .select("code_key", "line.*")
        .withColumn("predictor", explode("predictors"))
        .withColumn(
            "source_column",
            element_at(lit(list(CONDITION_MAP_COLUMNS)), source_position),
        )
        .select("code_key", "predictor", "source_column", "line_no")
    )


def group_predictors_by_key(condition_map: DataFrame) -> DataFrame:
    """Return the condition lookup with one row per key, to avoid join fan-out."""
    return (
        get_valid_condition_mappings(condition_map)
        .groupBy("code_key")
        .agg(min_by("predictors", "line_no").alias("predictors"))
        .where(size("predictors") > 0)
    )


def with_condition_predictors(
    df: DataFrame, code_col: str, condition_map: DataFrame
) -> DataFrame:
    """Add the ``predictors`` array for the code in ``code_col``, or null if it maps to no predictors."""
    return _join_on_code(df, code_col, group_predictors_by_key(condition_map))


def with_condition_flags(
    df: DataFrame, code_col: str, condition_map: DataFrame, flag_set: FlagSet
) -> DataFrame:
    """Add the predictors for the code in ``code_col``, encoded as ``flag_set``."""
    return _join_on_code(df, code_col, build_flags_by_key(condition_map, flag_set))


def build_flags_by_key(condition_map: DataFrame, flag_set: FlagSet) -> DataFrame:
    """Return the predictors for each ``code_key``, encoded as ``flag_set``."""
    predictors = group_predictors_by_key(condition_map).select(
        "code_key", explode("predictors").alias("name")
    )
    return predictors.groupBy("code_key").agg(*flag_set.collect("name"))


def _join_on_code(df: DataFrame, code_col: str, lookup: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("code_key", code_key(code_col))
    return lookup_join(keyed_df, lookup, ["code_key"], "left").drop("code_key")


def with_drug_flags(df: DataFrame, drug_map: DataFrame, flag_set: FlagSet) -> DataFrame:
    """Add the predictor for the code in ``atc``, encoded as ``flag_set``."""
    grouped_by_atc = drug_lookup(drug_map).groupBy(col("atc_code").alias("atc"))
    return lookup_join(
        df, grouped_by_atc.agg(*flag_set.collect("predictor")), ["atc"], "left"
    )


def with_drug_predictor(df: DataFrame, drug_map: DataFrame) -> DataFrame:
    """Add ``drug``, the predictor for the code in ``atc``, or null if the code is unmapped."""
    lookup = drug_lookup(drug_map).select("atc_code", "predictor").toDF("atc", "drug")
    return lookup_join(df, lookup, ["atc"], "left")


def get_dispensings_with_atc(tables: ClinicalTables) -> DataFrame:
    """Return all dispensings with the drug code in ``atc``, which is null for unknown concepts."""
    atc_codes = tables.concept.select("concept_id", "concept_code").toDF(
        "drug_concept_id", "atc"
    )
    return tables.drug_exposure.join(atc_codes, "drug_concept_id", "left")


def get_dated_condition_predictors(
    diagnoses: DataFrame, condition_map: DataFrame
) -> DataFrame:
    """Return one row per dated diagnosis and predictor mapped from its code, with no cohort or age filter."""
    dated_diagnoses = diagnoses.where(col("condition_start_date").isNotNull())
    return with_condition_predictors(
        dated_diagnoses, "condition_source_value", condition_map
    ).select(
        "person_id", "condition_start_date", explode("predictors").alias("predictor")
    )


def build_catalogue(mappings: Mappings) -> Catalogue:
    """Collect all predictor names, sorted within each kind, including those in overridden mapping rows.

    The catalogue defines the matrix's columns, so exceeding ``mappings.max_predictors`` raises ``InputError``.
    """
    drugs = mappings.drug_map.select(lit("drugs"), "pred_vars_1")
    conditions = mappings.condition_map.select(
        lit("conditions"), explode(_line_predictors())
    )
    names = (
        drugs.union(conditions).toDF("kind", "name").where(col("name") != "").distinct()
    )
    entries = names.orderBy("kind", "name").take(mappings.max_predictors + 1)
    if len(entries) > mappings.max_predictors:
        raise InputError(
            f"The mappings name more than {mappings.max_predictors} predictors"
        )
    return Catalogue(
        drugs=tuple(name for kind, name in entries if kind == "drugs"),
        conditions=tuple(name for kind, name in entries if kind == "conditions"),
    )


def create_catalogue_df(spark: SparkSession, catalogue: Catalogue) -> DataFrame:
    return create_literal_df(
        spark, catalogue.predictors, "kind string, name string, position int"
    )
