"""Data quality reports that show curators how well the mappings match the coded records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    row_number,
    try_divide,
    when,
)

from visitrisk.functions.codes import code_key, get_code_status, is_malformed
from visitrisk.functions.dates import year_or_zero
from visitrisk.functions.measures import total
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.lookups import (
    get_dispensings_with_atc,
    get_valid_condition_mappings,
    get_dated_condition_predictors,
    get_valid_drug_mappings,
    drug_lookup,
    group_predictors_by_key,
)
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import RECORD_DATE_COLUMNS
from visitrisk.sources.tables import ClinicalTables

# Tables that contain coded text, mapped to their record id and source value columns.
CODED_TABLES = {
    "condition_occurrence": ("condition_occurrence_id", "condition_source_value"),
    "observation": ("observation_id", "observation_source_value"),
}
# 2**14 HyperLogLog registers give the patient count estimate a standard error of 0.8%.
SKETCH_BITS = 14

_CODE_KEY_COLUMNS = ["mapping", "code_key"]


def union_coded_texts(tables: ClinicalTables) -> DataFrame:
    """Union all diagnoses and observations, with their coded text in ``source_value``."""
    diagnoses, observations = (
        getattr(tables, table).select(
            lit(table).alias("source_table"),
            col(id_col).alias("record_id"),
            "person_id",
            col(text_col).alias("source_value"),
            col(RECORD_DATE_COLUMNS[table]).alias("record_date"),
        )
        for table, (id_col, text_col) in CODED_TABLES.items()
    )
    return diagnoses.union(observations)


def extract_export_texts(export_df: DataFrame) -> DataFrame:
    """Unpivot the two coded text columns of a typed export; ``source_table`` holds the column name."""
    id_cols = [col("line_id").alias("record_id"), col("person_id")]
    return export_df.unpivot(
        id_cols, ["condition_icd_code", "observation"], "source_table", "source_value"
    )


def summarize_distinct_texts(texts: DataFrame) -> DataFrame:
    """Return the status, code key and record count of each distinct text, parsing it only once."""
    return (
        texts.dropna(subset="source_value")
        .groupBy("source_value")
        .agg(count("*").alias("n"))
        .select(
            "source_value",
            get_code_status("source_value").alias("status"),
            code_key("source_value").alias("code_key"),
            "n",
        )
    )


def malformed_codes(texts: DataFrame) -> DataFrame:
    """Return records whose text is intended as a code but cannot be parsed, with the reason."""
    reason = get_code_status("source_value").alias("reason")
    malformed = texts.where(is_malformed("source_value"))
    return malformed.select(
        "source_table", "record_id", "person_id", "source_value", reason
    )


def _union_coded_records(tables: ClinicalTables) -> DataFrame:
    """Union all diagnoses, observations and dispensings, with their ``mapping`` and raw ``code``."""
    texts = union_coded_texts(tables).selectExpr(
        "source_table",
        "person_id",
        "record_date",
        "'conditions' AS mapping",
        "source_value AS code",
    )
    drugs = get_dispensings_with_atc(tables).selectExpr(
        "'drug_exposure'", "person_id", "drug_exposure_start_date", "'drugs'", "atc"
    )
    return texts.union(drugs)


def _with_mapping_status(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Add ``code_key`` (null if the code cannot be parsed) and ``is_mapped`` (null if unmapped)."""
    key = when(col("mapping") == "drugs", col("code")).otherwise(code_key("code"))
    mapped_keys = _get_mapped_keys(mappings).withColumn("is_mapped", lit(True))
    return lookup_join(
        records.withColumn("code_key", key), mapped_keys, _CODE_KEY_COLUMNS, "left"
    )


def _get_mapped_keys(mappings: Mappings) -> DataFrame:
    """Return the condition and drug code keys that map to a predictor."""
    conditions = group_predictors_by_key(mappings.condition_map).select(
        lit("conditions"), "code_key"
    )
    drugs = drug_lookup(mappings.drug_map).select(lit("drugs"), "atc_code")
    return conditions.union(drugs).toDF(*_CODE_KEY_COLUMNS)


def find_mapping_conflicts(tables: ClinicalTables, mappings: Mappings) -> DataFrame:
    """Return codes with conflicting mapping lines and the number of diagnoses or dispensings affected."""
    conditions = get_valid_condition_mappings(mappings.condition_map).select(
        lit("conditions"), "code_key", "line_no", "predictors"
    )
    drugs = get_valid_drug_mappings(mappings.drug_map).select(
        lit("drugs"), "atc_code", "line_no", array("predictor")
    )
    conflicts = (
        conditions.union(drugs)
        .toDF(*_CODE_KEY_COLUMNS, "line_no", "meaning")
        .groupBy(*_CODE_KEY_COLUMNS)
        .agg(
            count("*").alias("lines"),
            count_distinct("meaning").alias("meanings"),
            F.min("line_no").alias("winning_line_no"),
        )
        .where(col("meanings") > 1)
    )
    condition_counts = tables.condition_occurrence.groupBy(
        "condition_source_value"
    ).count()
    drug_counts = get_dispensings_with_atc(tables).groupBy("atc").count()
    record_counts = (
        condition_counts.select(
            lit("conditions"), code_key("condition_source_value"), "count"
        )
        .union(drug_counts.select(lit("drugs"), "atc", "count"))
        .toDF(*_CODE_KEY_COLUMNS, "n")
        .groupBy(*_CODE_KEY_COLUMNS)
        .agg(F.sum("n").alias("records"))
    )
    return conflicts.join(record_counts, _CODE_KEY_COLUMNS, "left").fillna(
        0, subset="records"
    )


def compute_mapping_coverage(tables: ClinicalTables, mappings: Mappings) -> DataFrame:
    """Count total, parseable and mapped records per table and year."""
    year = year_or_zero("record_date").alias("year")
    record_count = col("count")
    # Pre-aggregate so each text is parsed once per year rather than once per record.
    code_counts = (
        _union_coded_records(tables)
        .groupBy("source_table", year, "mapping", "code")
        .count()
    )
    return (
        _with_mapping_status(code_counts, mappings)
        .groupBy("source_table", "year")
        .agg(
            F.sum(record_count).alias("n"),
            total(when(col("code_key").isNotNull(), record_count)).alias("coded"),
            total(when(col("is_mapped"), record_count)).alias("mapped"),
        )
        .withColumn("mapped_share", try_divide("mapped", "coded"))
    )


def rank_unmapped_codes(
    tables: ClinicalTables, mappings: Mappings, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` most frequent parseable codes without a predictor, ranked within each mapping."""
    rank_window = Window.partitionBy("mapping").orderBy(desc("records"), "code_key")
    return (
        _with_mapping_status(_union_coded_records(tables), mappings)
        .where("if(is_mapped, NULL, code_key) IS NOT NULL")
        .groupBy(*_CODE_KEY_COLUMNS)
        .agg(count("*").alias("records"), count_distinct("person_id").alias("persons"))
        # Spark pushes the rank limit down to each partition before shuffling by mapping.
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .select("mapping", "rank", "code_key", "records", "persons")
    )


def estimate_patients(diagnoses: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Return the exact diagnosis count and approximate distinct patient count per predictor and year."""
    return (
        get_dated_condition_predictors(diagnoses, condition_map)
        .groupBy("predictor", F.year("condition_start_date").alias("year"))
        .agg(
            count("*").alias("records"),
            hll_sketch_estimate(hll_sketch_agg("person_id", SKETCH_BITS)).alias(
                "patients"
            ),
        )
    )
