"""Aggregate a patient's history within date windows around each visit.

Joining visits to history by patient and filtering on dates would pair every visit of a patient with
every record, which is quadratic for frequent attenders. Three techniques avoid that:

- Dates are binned into 63-day blocks and the join key is patient and block, so a window matches
  only the few blocks it overlaps, and a patient's work is spread over many tasks.
- History is aggregated before the join, so a block holds a bounded number of rows.
- Visits are deduplicated by patient and dates, so each combination is computed once.

The join cost is therefore bounded by the date range, however many records a patient has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from visitrisk.functions.dates import DateRange
from visitrisk.operators.joins import lookup_join

# One day per bit of a 64-bit integer, excluding the sign bit.
BLOCK_DAYS = 63

_BLOCK_START = f"block * {BLOCK_DAYS}"
# Bitmask of the block's days from the window's first day to its last, inclusive.
_WINDOW_MASK = f"""
    shiftleft(-1L, greatest(unix_date(window_first) - {_BLOCK_START}, 0))
    & ~shiftleft(-1L, least(unix_date(window_last) + 1 - {_BLOCK_START}, {BLOCK_DAYS}))
"""
# The number of set bits in ``hits``, and the dates of the lowest and highest set bits.
_HIT_DATES = (
    "bit_count(hits) AS n_days",
    f"date_from_unix_date({_BLOCK_START} + bit_count(~hits & (hits - 1))) AS first_date",
    f"date_from_unix_date({_BLOCK_START} + length(bin(hits)) - 1) AS last_date",
)


def aggregate_days_in_windows(
    visits_df: DataFrame,
    daily_df: DataFrame,
    *,
    anchor: Sequence[str],
    windows: Sequence[DateRange],
    measures: Sequence[Column],
) -> DataFrame:
    """Add ``measures`` over the patient's daily rows in each visit's windows; null if there are none.

    Args:
        visits_df: rows with ``person_id`` and the ``anchor`` columns.
        daily_df: at most one row per ``person_id`` and ``fact_date``, with any other columns.
        anchor: the date columns of ``visits_df`` that the windows are built from.
        windows: the date ranges; the ``window`` column holds the index of the one a day falls in.
        measures: aggregate expressions over the columns of ``daily_df``, the anchor and ``window``.
    """
    join_keys = ["person_id", *anchor]
    summary_df = (
        _explode_window_blocks(visits_df, join_keys, windows)
        .join(
            daily_df.withColumn("block", expr(_block_index_sql("fact_date"))),
            ["person_id", "block"],
        )
        .where("fact_date BETWEEN window_first AND window_last")
        .groupBy(*join_keys)
        .agg(*measures)
    )
    return _join_summary(visits_df, summary_df, join_keys, "left")


def aggregate_facts_in_window(
    visits_df: DataFrame,
    facts_df: DataFrame,
    *,
    anchor: str,
    window: DateRange,
    measures: Sequence[Column],
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add ``measures`` over the fact dates that fall in each visit's window.

    A fact's dates within a block are packed into one integer bitset, which also deduplicates them,
    and the window is applied as a bitmask.

    Args:
        visits_df: rows with ``person_id`` and the ``anchor`` date that the window is built from.
        facts_df: ``person_id``, ``fact_date`` and any columns that identify the fact.
        measures: aggregate expressions over the fact columns and over ``n_days``, ``first_date`` and
            ``last_date``, which describe a fact's distinct dates in one block of the window.
            For example, ``sum(n_days)`` counts its dates and ``max(last_date)`` is the latest.
        by: fact columns to group by, giving one row per visit and group.
        how: join type; ``left`` keeps visits without facts, with null measures.
    """
    join_keys = ["person_id", anchor]
    packed_df = (
        facts_df.where("fact_date IS NOT NULL")
        .groupBy(
            *facts_df.drop("fact_date").columns,
            expr(f"{_block_index_sql('fact_date')} AS block"),
        )
        .agg(
            expr(
                f"bit_or(shiftleft(1L, pmod(unix_date(fact_date), {BLOCK_DAYS}))) AS days"
            )
        )
    )
    summary_df = (
        _explode_window_blocks(visits_df, join_keys, [window])
        .selectExpr(*join_keys, "block", f"{_WINDOW_MASK} AS mask")
        .join(packed_df, ["person_id", "block"])
        .selectExpr("*", "days & mask AS hits")
        .where("hits != 0")
        .selectExpr("*", *_HIT_DATES)
        .groupBy(*join_keys, *by)
        .agg(*measures)
    )
    return _join_summary(visits_df, summary_df, join_keys, how)


def _block_index_sql(date_col: str) -> str:
    return f"int(floor(unix_date({date_col}) / {BLOCK_DAYS}))"


def _explode_window_blocks(
    visits_df: DataFrame, join_keys: list[str], windows: Sequence[DateRange]
) -> DataFrame:
    """Return one row per distinct ``join_keys``, ``window`` and ``block`` that the window overlaps.

    Spark estimates the output size as one row per visit and would broadcast it even when it is far
    too large. The hint requests a sort-merge join, in which each task reads only its own partition.
    """
    bounds = [struct(lit(index), *window) for index, window in enumerate(windows)]
    window_schema = "struct<window: int, window_first: date, window_last: date>"
    blocks = f"sequence({_block_index_sql('window_first')}, {_block_index_sql('window_last')})"
    return (
        visits_df.select(*join_keys)
        .distinct()
        .select("*", inline(array(*[window.cast(window_schema) for window in bounds])))
        .where("window_first <= window_last")
        .selectExpr("*", f"explode({blocks}) AS block")
        .hint("merge")
    )


def _join_summary(
    visits_df: DataFrame, summary_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    # A struct key makes the join null-safe: a visit with one null date still matches its other date's window.
    composite_key = struct(*join_keys)
    summary_df = summary_df.withColumn("_keys", composite_key).drop(*join_keys)
    return lookup_join(
        visits_df.withColumn("_keys", composite_key), summary_df, ["_keys"], how
    ).drop("_keys")
