"""Column helpers for arrays of predictors and dates."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    lit,
    parse_json,
    sort_array,
)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its length."""
    return parse_json(lit(json.dumps(list(values)))).cast("array<string>")


def coalesce_to_empty_array(array_col: Column | str) -> Column:
    return coalesce(array_col, array())


def collect_sorted_set(value_col: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array sorted in ascending order.

    Each group's set is held in memory, so use this only for columns with bounded cardinality,
    such as catalogue predictors and dates.
    """
    return sort_array(collect_set(value_col))
