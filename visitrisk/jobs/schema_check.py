"""Validate a source's schema before reading any data from it."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

from visitrisk.errors import InputError
from visitrisk.operators.conformance import COLUMNS_READ
from visitrisk.sources.tables import TableSource


def find_schema_errors(
    source: TableSource, required: Mapping[str, Iterable[str]] = COLUMNS_READ
) -> list[str]:
    """Return an error message for each required table or column missing from the source."""
    actual_columns = source.clinical_columns()
    errors = []
    for table, columns in required.items():
        if not actual_columns[table]:
            errors.append(f"table {table} is missing")
            continue
        errors += [
            f"column {table}.{name} is missing"
            for name in columns
            if name not in actual_columns[table]
        ]
    return errors


def require_columns(
    source: TableSource, required: Mapping[str, Iterable[str]] = COLUMNS_READ
) -> None:
    """Raise a single ``InputError`` listing all missing tables and columns, if there are any."""
    if errors := find_schema_errors(source, required):
        raise InputError(f"{source} cannot be used: {'; '.join(errors)}")


def format_report_lines(findings: DataFrame) -> Iterator[str]:
    """Format the result of :func:`visitrisk.operators.conformance.check_databases` as a report for partners."""
    for row in findings.orderBy("table_catalog").toLocalIterator():
        database = row.table_catalog
        yield from (
            f"{database}: table {table} is missing" for table in row.missing_tables
        )
        yield from (
            f"{database}: column {column} is missing" for column in row.missing_columns
        )
        if row.all_present:
            yield f"{database}: all required tables and columns are present"
