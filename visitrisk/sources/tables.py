"""Read tables by name from a Parquet folder, the Spark catalog or a JDBC database."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitrisk.errors import InputError
from visitrisk.session import run_concurrently
from visitrisk.sources.files import SharedPath
from visitrisk.sources.runs import resolve_latest_run
from visitrisk.sources.schemas import (
    CLINICAL_SCHEMAS,
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    to_ddl,
)


class TableSource(ABC):
    """Base class for sources that expose the study's input tables under their standard names."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema.

        Missing columns are never filled in. A table without a required column is rejected. Missing
        ``OPTIONAL_COLUMNS`` are omitted, so only jobs that need them fail.
        """

    @abstractmethod
    def columns(self, table: str) -> list[str]:
        """Return the table's actual column names, or an empty list if it does not exist."""

    def listing(self) -> DataFrame:
        """Return database column metadata in the format of ``information_schema.columns``."""
        return self.read("schema_columns")

    def clinical_columns(self) -> dict[str, list[str]]:
        """Return the actual column names of each of the seven clinical tables."""
        lookups = [partial(self.columns, table) for table in CLINICAL_SCHEMAS]
        return dict(zip(CLINICAL_SCHEMAS, run_concurrently(self.spark, *lookups)))


def _resolve_schema(columns: Iterable[str], table: str) -> dict[str, str]:
    """Return the declared schema restricted to ``columns``; raise if a required column is missing."""
    actual_columns = {name.lower() for name in columns}
    schema = TABLE_SCHEMAS[table]
    if missing := [
        name for name in schema if name not in actual_columns | OPTIONAL_COLUMNS
    ]:
        raise InputError(f"{table} lacks the columns {', '.join(missing)}")
    return {
        name: data_type for name, data_type in schema.items() if name in actual_columns
    }


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    schema = _resolve_schema(df.columns, table)
    return df.select(
        *[col(name).cast(data_type).alias(name) for name, data_type in schema.items()]
    )


@dataclass
class FolderSource(TableSource):
    """Table source backed by a folder with one ``<table>.parquet`` file or directory per table.

    If the folder contains numbered runs, such as those written by ``load``, the latest run is read.
    """

    spark: SparkSession = field(repr=False)
    folder: str

    def __post_init__(self) -> None:
        self.folder = resolve_latest_run(self.spark, self.folder)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(self.path(table))

    def columns(self, table: str) -> list[str]:
        try:
            return self.spark.read.parquet(self.path(table)).columns
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return []
            raise

    def stream(self, table: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        # File streams require a directory or glob; the braces form a glob that also matches a single file.
        return (
            self.spark.readStream.schema(self._schema(table))
            .option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(self.path(f"{{{table}}}"))
        )

    def _schema(self, table: str) -> str:
        """Return the table's DDL schema, assuming all declared columns if its directory is empty."""
        if not SharedPath(self.spark, self.path(table)).exists():
            raise InputError(f"{table} is missing: nothing found at {self.path(table)}")
        return to_ddl(
            _resolve_schema(self.columns(table) or TABLE_SCHEMAS[table], table)
        )


@dataclass(frozen=True)
class CatalogSource(TableSource):
    """Table source backed by a database in the Spark catalog."""

    spark: SparkSession = field(repr=False)
    database: str

    def read(self, table: str) -> DataFrame:
        return _cast_to_schema(self.spark.table(f"{self.database}.{table}"), table)

    def columns(self, table: str) -> list[str]:
        qualified_name = f"{self.database}.{table}"
        return (
            self.spark.table(qualified_name).columns
            if self.spark.catalog.tableExists(qualified_name)
            else []
        )


@dataclass(frozen=True)
class JdbcSource(TableSource):
    """Table source backed by a relational database schema, such as an OMOP instance in PostgreSQL.

    Each read is split into ``connections`` range partitions on the table's first column, a row ID
    that stays evenly distributed even when the data is skewed by patient.
    """

    spark: SparkSession = field(repr=False)
    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = field(default=16, repr=False)

    def _load(self, relation: str, **partition_options) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            relation,
            properties={"fetchsize": "10000", **self.properties},
            **partition_options,
        )

    def read(self, table: str) -> DataFrame:
        relation = f"{self.schema}.{table}"
        partition_key = next(iter(TABLE_SCHEMAS[table]))
        bounds_query = f"(SELECT min({partition_key}) AS lowest, max({partition_key}) AS highest FROM {relation}) span"
        min_id, max_id = self._load(bounds_query).first()
        df = self._load(
            relation,
            column=partition_key,
            lowerBound=int(min_id or 0),
            upperBound=int(max_id or 0) + 1,
            numPartitions=self.connections,
        )
        return _cast_to_schema(df, table)

    def listing(self) -> DataFrame:
        return _cast_to_schema(
            self._load("information_schema.columns"), "schema_columns"
        )

    def columns(self, table: str) -> list[str]:
        table_filter = (col("table_schema") == self.schema) & (
            col("table_name") == table
        )
        return [row.column_name for row in self.listing().where(table_filter).collect()]


class ClinicalTables:
    """The seven OMOP tables used by the study, each loaded lazily on first access."""

    person: DataFrame
    visit_occurrence: DataFrame
    condition_occurrence: DataFrame
    observation: DataFrame
    death: DataFrame
    drug_exposure: DataFrame
    concept: DataFrame

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = cache(read)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in CLINICAL_SCHEMAS:
            raise AttributeError(table)
        return self._read(table)

    @classmethod
    def read(cls, source: TableSource) -> "ClinicalTables":
        return cls(source.read)

    def replacing(self, **tables: DataFrame) -> "ClinicalTables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return ClinicalTables(
            lambda table: tables[table] if table in tables else self._read(table)
        )
