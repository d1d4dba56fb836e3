"""Patient history features computed over each cohort visit's lookback window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, explode, lit

from visitrisk.functions.dates import pre_visit_window, lookback_window
from visitrisk.operators.history import History
from visitrisk.operators.joins import lookup_join
from visitrisk.operators.lookups import with_drug_predictor
from visitrisk.operators.time_windows import aggregate_facts_in_window

LOOKBACK_MONTH_OPTIONS = (1, 3, 6, 12, 24)


def _aggregate_lookback(
    history: History,
    facts: DataFrame,
    months: int,
    by: Sequence[str],
    *measures: Column
) -> DataFrame:
    """Aggregate the facts in each visit's lookback window, adding ``last_date``. Visits with none are dropped."""
    return aggregate_facts_in_window(
        history.visits(),
        facts,
        anchor="visit_start_date",
        window=lookback_window("visit_start_date", months),
        measures=[*measures, F.max("last_date").alias("last_date")],
        by=by,
    )


def build_condition_flags(history: History, condition_map: DataFrame) -> DataFrame:
    """Return one row per visit and condition predictor in its lookback window, with the latest date."""
    facts = history.condition_facts(condition_map)
    flags = _aggregate_lookback(
        history, facts, history.study.lookback_months, ["predictor"]
    )
    return flags.select("visit_id", "predictor", "last_date")


def build_drug_flags(history: History, drug_map: DataFrame) -> DataFrame:
    """Return one row per visit and drug predictor, with drugs dated by the patient's diagnoses.

    All of a patient's drugs apply to every diagnosis date, so a visit gets all of them if its
    lookback window contains any diagnosis, and none otherwise.
    """
    diagnosis_dates = history.dated_diagnoses().select("person_id", "fact_date")
    visits_with_diagnoses = _aggregate_lookback(
        history, diagnosis_dates, history.study.lookback_months, by=[]
    )
    visits_with_drugs = lookup_join(
        visits_with_diagnoses, history.patient_drugs(drug_map), ["person_id"]
    )
    return visits_with_drugs.select("visit_id", explode("drugs").alias("predictor"))


def build_dispensed_drug_flags(history: History, drug_map: DataFrame) -> DataFrame:
    """Build drug flags from actual dispensing dates, with the count of distinct dates and the latest date."""
    facts = with_drug_predictor(history.dispensings(), drug_map).select(
        "person_id",
        col("drug_exposure_start_date").alias("fact_date"),
        col("drug").alias("predictor"),
    )
    date_count = F.sum("n_days").alias("exposure_dates")
    flags = _aggregate_lookback(
        history,
        facts.dropna(),
        history.study.lookback_months,
        ["predictor"],
        date_count,
    )
    return flags.select("visit_id", "predictor", "exposure_dates", "last_date")


def prior_events(history: History) -> DataFrame:
    """Count the days with an emergency self-harm event in the window before each visit."""
    event_counts = aggregate_facts_in_window(
        history.visits(),
        history.event_diagnoses().select("person_id", "fact_date"),
        anchor="visit_start_date",
        window=pre_visit_window("visit_start_date", history.study.lookback_months),
        measures=[F.sum("n_days").alias("events")],
        how="left",
    )
    return event_counts.select(
        "visit_id", "person_id", coalesce("events", lit(0)).alias("events")
    )


def compute_prevalence_by_lookback(
    history: History,
    condition_map: DataFrame,
    window_months: Sequence[int] = LOOKBACK_MONTH_OPTIONS,
) -> DataFrame:
    """Compute the count and share of visits flagged for each condition, per lookback length in months.

    Shorter windows are derived from each predictor's latest date in the longest window.
    """
    total_visits = history.visits().agg(count("*")).scalar()
    return (
        _aggregate_lookback(
            history,
            history.condition_facts(condition_map),
            max(window_months),
            ["predictor"],
        )
        .withColumn("months", explode(lit(list(window_months))))
        .where(col("visit_start_date") < add_months("last_date", "months"))
        .groupBy("months", "predictor")
        .agg(count("*").alias("visits"))
        .withColumn("share", col("visits") / total_visits)
    )
