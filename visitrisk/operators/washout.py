"""Select index visits: each patient's visits with non-overlapping follow-up periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from visitrisk.operators.joins import lookup_join
from visitrisk.study import Study

_PATIENT_DAY_KEY = ["person_id", "visit_start_date"]
_WASHOUT_STATE_TYPE = """struct<
    free_from: date,
    seen: bigint,
    reached: array<struct<visit_start_date: date, closing_id: bigint, earlier: bigint>>
>"""


def select_index_visits(visits_df: DataFrame, study: Study = Study()) -> DataFrame:
    """Keep each patient's first visit, then the first to start after its follow-up, and so on.

    ``visits_df`` has one row per visit; same-day visits are ordered by ``visit_id``. ``seq``
    numbers a patient's index visits, and ``skipped`` counts the visits excluded after each.

    Each selection depends on the previous one, so the scan is sequential. It iterates over a
    patient's distinct start dates rather than the visits, so it is bounded by the date range.
    """
    # The windows run only over index visits, about one per patient and follow-up period.
    patient_window = Window.partitionBy("person_id")
    ordered_window = patient_window.orderBy("visit_start_date", "visit_id")
    position_in_day = col("seq") - rank().over(
        patient_window.orderBy("visit_start_date")
    )
    next_position = coalesce(lead("place").over(ordered_window), col("seen"))
    return (
        lookup_join(visits_df, _find_eligible_days(visits_df, study), _PATIENT_DAY_KEY)
        .where(col("closing_id").isNull() | (col("visit_id") <= col("closing_id")))
        .withColumn("seq", row_number().over(ordered_window))
        .withColumn("place", col("earlier") + position_in_day)
        .select(
            "visit_id",
            "person_id",
            "seq",
            "visit_start_date",
            "visit_end_date",
            (next_position - col("place") - 1).alias("skipped"),
        )
    )


def _find_eligible_days(visits_df: DataFrame, study: Study) -> DataFrame:
    """Find the start dates that fall outside the follow-up of every earlier index visit.

    On these dates, visits are kept up to ``closing_id``, the first whose follow-up extends past the date.
    That is the day's first visit, unless one is recorded as ending long before it starts.
    """
    next_eligible_date = add_months("visit_end_date", study.follow_up_months)
    closing_id = when(next_eligible_date > col("visit_start_date"), col("visit_id"))
    daily_df = visits_df.groupBy(*_PATIENT_DAY_KEY).agg(
        count("*").alias("n"),
        F.min(closing_id).alias("closing_id"),
        min_by(next_eligible_date, closing_id).alias("free_from"),
    )
    day = struct("visit_start_date", "n", "closing_id", "free_from")
    timelines_df = daily_df.groupBy("person_id").agg(
        sort_array(collect_list(day)).alias("days")
    )
    initial_state = struct(lit(None), lit(0), array()).cast(_WASHOUT_STATE_TYPE)
    final_state_df = timelines_df.select(
        "person_id",
        aggregate("days", initial_state, _update_washout_state).alias("walk"),
    )
    return final_state_df.select("person_id", "walk.seen", inline("walk.reached"))


def _update_washout_state(walk: Column, day: Column) -> Column:
    visit_count = walk.seen + day.n
    entry = struct(
        day.visit_start_date.alias("visit_start_date"),
        day.closing_id.alias("closing_id"),
        walk.seen.alias("earlier"),
    )
    skipped_state = struct(walk.free_from, visit_count, walk.reached).cast(
        _WASHOUT_STATE_TYPE
    )
    eligible_state = struct(
        day.free_from, visit_count, array_append(walk.reached, entry)
    ).cast(_WASHOUT_STATE_TYPE)
    return when(day.visit_start_date < walk.free_from, skipped_state).otherwise(
        eligible_state
    )
