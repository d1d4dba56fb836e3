"""Helpers to build small tables and to compare results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from visitrisk.sources.schemas import EXPORT_FIELDS, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
CASE = "potential_cases_fin: 1"
EMERGENCY = 9203
INPATIENT = 9201
SUICIDE = 4303690
EXPORT_HEADER = "\t".join(EXPORT_FIELDS)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema; omitted columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder, **rows_by_table):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def format_export_line(**fields):
    return "\t".join(
        "" if fields.get(name) is None else str(fields[name]) for name in EXPORT_FIELDS
    )


def run_sql(statement, folder, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df):
    """Collect a DataFrame or Arrow table as a sorted list of dicts."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return sorted(
        table.to_pylist(), key=lambda row: [_sort_key(value) for value in row.values()]
    )


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}, expected {expected_row}"


def auc(scores):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly by ``probability``."""
    positives, negatives = (
        scores.probability[scores.outcome == label].to_numpy() for label in (1, 0)
    )
    return np.sign(positives[:, None] - negatives).mean() / 2 + 0.5


def _sort_key(value):
    if isinstance(value, float):
        return ""
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
