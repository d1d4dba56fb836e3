"""Queries that run a streaming job over the available files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from visitrisk.jobs.train import Experiment
from visitrisk.plans import inputs
from visitrisk.sources.scratch import create_scratch_folder
from visitrisk.sources.tables import FolderSource
from visitrisk.streaming.clinical import (
    CohortEnrolment,
    ConditionProfiles,
    MonthlyCases,
    OutcomeLabels,
)
from visitrisk.streaming.exports import ExportIngest, RepeatEvents
from visitrisk.streaming.risk import DecileMonitor, ForestScoring
from visitrisk.study import Study


def stream_extraction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines as typed rows, quarantine malformed lines, and return counts per file."""
    job = ExportIngest(spark, create_scratch_folder(spark, "ingest"))
    job.start(FolderSource(spark, data_dir).stream("extraction")).awaitTermination()
    return job.read()


def stream_repeat_events(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each self-harm event in the export, with the patient's event count for the preceding year."""
    job = RepeatEvents(spark, create_scratch_folder(spark, "events"), study)
    job.start(FolderSource(spark, data_dir).stream("extraction")).awaitTermination()
    return job.read()


def stream_cohort_visits(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the cohort from separate visit and label streams, recording when each row became available."""
    source = FolderSource(spark, data_dir)
    job = CohortEnrolment(spark, create_scratch_folder(spark, "enrolment"), study)
    job.start(
        source.stream("visit_occurrence"),
        source.stream("observation"),
        source.read("person"),
        source.read("concept"),
    ).awaitTermination()
    return job.read()


def stream_condition_profile(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Maintain each patient's current condition predictors so new visits can be scored immediately."""
    source = FolderSource(spark, data_dir)
    job = ConditionProfiles(spark, create_scratch_folder(spark, "profiles"), study)
    job.start(
        source.stream("condition_occurrence"), source.read("condition_map")
    ).awaitTermination()
    return job.read()


def stream_outcome_labels(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Label cohort visits from a diagnosis stream, recording when each label became positive."""
    diagnosis_stream = FolderSource(spark, data_dir).stream("condition_occurrence")
    job = OutcomeLabels(spark, create_scratch_folder(spark, "labels"))
    job.start(
        diagnosis_stream, inputs.history(spark, data_dir, study)
    ).awaitTermination()
    return job.read()


def stream_monthly_cases(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count self-harm cases and late-arriving records per month from an observation stream."""
    job = MonthlyCases(spark, create_scratch_folder(spark, "months"), study)
    job.start(FolderSource(spark, data_dir).stream("observation")).awaitTermination()
    return job.read()


def stream_decile_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's distribution across fixed risk deciles to detect drift."""
    source = FolderSource(spark, data_dir)
    job = DecileMonitor(spark, create_scratch_folder(spark, "monitor"))
    job.freeze_cuts(source.read("site_matrix"))
    job.start(source.stream("site_matrix")).awaitTermination()
    return job.read()


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the default forest, then score a stream of matrix rows with the saved model."""
    source = FolderSource(spark, data_dir)
    model_folder = create_scratch_folder(spark, "model")
    Experiment.split(source.read("site_matrix"), inputs.SITE_CATALOGUE).fit().save(
        model_folder
    )
    job = ForestScoring(spark, create_scratch_folder(spark, "scoring"))
    job.start(source.stream("site_matrix"), model_folder).awaitTermination()
    return job.read()
