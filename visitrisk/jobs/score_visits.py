"""Score visits directly from the clinical database with a saved model bundle, without refitting."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from visitrisk.catalogue import OUTCOME, VISIT_COLUMN
from visitrisk.jobs.schema_check import require_columns
from visitrisk.models.bundle import Bundle
from visitrisk.operators.matrix import build_database_matrix
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.runs import new_run
from visitrisk.sources.scratch import write_table
from visitrisk.sources.tables import ClinicalTables, TableSource
from visitrisk.study import Study


def score_new_visits(
    source: TableSource,
    mappings: Mappings,
    bundle: Bundle,
    start_date: date,
    output_dir: str,
    study: Study = Study(),
) -> DataFrame:
    """Write ``scores/`` for visits that end on or after ``start_date`` and meet the other study criteria.

    Each row holds the visit's ids, predictors and scores on the bundle's risk scale. Predictors are
    matched to the bundle by kind and name, so the mappings may include names added since it was fitted.
    """
    require_columns(source)
    scoring_study = replace(study, first_day=start_date, last_day=date.max)
    matrix = build_database_matrix(ClinicalTables.read(source), mappings, scoring_study)
    predictions = bundle.assess(matrix.as_inputs(bundle.forest.catalogue))
    scores = predictions.select(
        f"{VISIT_COLUMN}.*",
        "probability",
        "percentile",
        "decile_label",
        "relative_risk",
    )
    with new_run(source.spark, output_dir) as run_dir:
        return write_table(scores.drop(OUTCOME), f"{run_dir}/scores")
