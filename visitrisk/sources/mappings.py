"""Curated mappings from drug and diagnosis codes to predictors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from visitrisk.errors import InputError
from visitrisk.sources.files import SharedPath
from visitrisk.sources.schemas import TABLE_SCHEMAS
from visitrisk.sources.tables import TableSource

MAX_PREDICTORS = 20_000


@dataclass(frozen=True)
class Mappings:
    """Drug and condition mapping tables; ``line_no`` breaks ties between rows with the same code.

    Each predictor becomes a column, so mappings that exceed ``max_predictors`` are rejected.
    """

    drug_map: DataFrame
    condition_map: DataFrame
    max_predictors: int = MAX_PREDICTORS

    @classmethod
    def read(cls, source: TableSource) -> "Mappings":
        """Read both mappings from the same source as the clinical tables."""
        return cls(source.read("drug_map"), source.read("condition_map"))

    @classmethod
    def from_files(
        cls, spark: SparkSession, drug_path: str, condition_path: str
    ) -> "Mappings":
        """Read the mappings from curated TSV files, or from Parquet if a path ends in ``.parquet``."""
        return cls(
            _read_mapping(spark, drug_path, "drug_map"),
            _read_mapping(spark, condition_path, "condition_map"),
        )

    def fingerprint(self) -> int | None:
        """Return a hash of the rows in both mappings, for change detection."""
        drug_hashes, condition_hashes = (
            mapping_df.select(xxhash64(to_json(struct("*"))).alias("line"))
            for mapping_df in (self.drug_map, self.condition_map)
        )
        return drug_hashes.union(condition_hashes).agg(bit_xor("line")).first()[0]


def _read_mapping(spark: SparkSession, path: str, table: str) -> DataFrame:
    location = SharedPath(spark, path)
    if not location.exists():
        raise InputError(f"The mapping {table} is missing: nothing found at {path}")
    is_parquet = str(location).endswith(".parquet")
    df = spark.read.parquet(path) if is_parquet else _read_curated_file(spark, path)
    schema = TABLE_SCHEMAS[table]
    missing = [name for name in schema if name not in df.columns]
    if missing:
        raise InputError(
            f"The mapping {table} at {path} lacks the columns {', '.join(missing)}"
        )
    return df.select(*[col(name).cast(data_type) for name, data_type in schema.items()])


def _read_curated_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV file, normalizing headers (``ICD SYSTEM`` to ``icd_system``). Invalid UTF-8 becomes U+FFFD."""
    # Spark never splits a multiLine file, so the IDs are sequential. Start at 2 as the header is line 1.
    df = spark.read.csv(path, sep="\t", header=True, multiLine=True, escape='"')
    column_names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    return df.toDF(*column_names).withColumn(
        "line_no", monotonically_increasing_id() + 2
    )
