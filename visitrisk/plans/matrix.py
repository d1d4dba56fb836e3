"""Queries that build the study matrix from the clinical database in several formats and report on it."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitrisk.jobs.extract import extract_database, write_sparse_matrix
from visitrisk.jobs.refresh import MatrixStore
from visitrisk.jobs.release import read_release, release_matrices
from visitrisk.operators import matrix_reports
from visitrisk.operators.export import export_cohort, get_export_history
from visitrisk.operators.flat_history import count_flat_history
from visitrisk.operators.lookups import build_catalogue
from visitrisk.operators.matrix import Matrix, build_database_matrix
from visitrisk.plans import inputs, windows
from visitrisk.session import run_concurrently
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.scratch import materialize, create_scratch_folder
from visitrisk.sources.tables import FolderSource
from visitrisk.study import Study

# Default cutoff timestamp for the initial load in the incremental refresh report.
INITIAL_LOAD_CUTOFF = datetime(2019, 7, 1, tzinfo=UTC)
# Protocol for the partner that studies inpatients aged 16 and over.
WARD_STUDY = Study(
    emergency_concept=9201,
    suicide_concept=2100000100,
    case_labels=(
        "potential_cases_fin: 1",
        "potential_cases_fin: 2",
        "potential_cases_fin: 4",
    ),
    first_day=date(2013, 1, 1),
    last_day=date(2020, 12, 31),
    min_age=16,
)


def _build_matrix(spark: SparkSession, data_dir: str, study: Study = Study()) -> Matrix:
    return build_database_matrix(
        inputs.read_clinical_tables(spark, data_dir),
        inputs.read_mappings(spark, data_dir),
        study,
    )


def database_to_matrix(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the study matrix from the clinical database, one row per cohort visit and case label.

    Each row has the patient's sex and age, the prior events, drugs and conditions in the one-year
    lookback window, and whether self-harm or suicide occurs in the follow-up year. This runs the full
    extraction job, which also writes the dense matrix, its catalogue and the malformed codes.
    """
    source = FolderSource(spark, data_dir)
    return extract_database(
        source, Mappings.read(source), create_scratch_folder(spark, "matrix"), study
    ).matrix


def partner_protocol_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrices for the standard and ward protocols, then read both back from their files."""
    source = FolderSource(spark, data_dir)
    protocols = {"standard": Study(), "ward": WARD_STUDY}
    locations = release_matrices(
        source,
        Mappings.read(source),
        protocols,
        create_scratch_folder(spark, "release"),
    )
    release_dfs = [
        read_release(spark, location).select(lit(partner).alias("partner"), "*")
        for partner, location in locations.items()
    ]
    return reduce(DataFrame.union, release_dfs)


def matrix_wide_table(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the dense matrix: sex, age, events, a 0/1 column per drug and condition, and the outcome."""
    return _build_matrix(spark, data_dir, study).as_dense()


def matrix_sparse_vectors(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Write the matrix as sparse vectors, along with the indexed catalogue."""
    return write_sparse_matrix(
        _build_matrix(spark, data_dir, study), create_scratch_folder(spark, "sparse")
    )


def matrix_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    first_before: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Store the matrix as of ``first_before``, refresh it incrementally, and report each row's change type."""
    source = FolderSource(spark, data_dir)
    mappings = inputs.read_mappings(spark, data_dir)
    store = MatrixStore(spark, create_scratch_folder(spark, "store"))
    initial_version = store.refresh(source, mappings, study, loaded_before=first_before)
    store.refresh(source, mappings, study)
    return store.read(changes_since=initial_version)


def matrix_run_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count a run's visits, patients, history rows and predictors, for the database and the export."""
    export_rows = inputs.read_export_rows(spark, data_dir)
    history, cohort, catalogue = run_concurrently(
        spark,
        lambda: inputs.history(spark, data_dir, study),
        lambda: materialize(
            export_cohort(inputs.table(spark, data_dir, "extraction"), study), "cohort"
        ),
        lambda: build_catalogue(inputs.read_mappings(spark, data_dir)),
    )
    database_summary = matrix_reports.summarize_run(
        "database", history.cohort, count_flat_history(history), catalogue
    )
    export_count_df = get_export_history(export_rows, cohort).groupBy().count()
    return database_summary.union(
        matrix_reports.summarize_run("extraction", cohort, export_count_df, catalogue)
    )


def matrix_column_sums(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Sum each matrix column to help detect empty or implausible predictors."""
    matrix = _build_matrix(spark, data_dir, study)
    return matrix_reports.compute_column_sums(matrix.as_lists(), matrix.catalogue)


def cohort_characteristics(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize cohort size, prior events, predictor counts and outcome rate by sex and age band."""
    return matrix_reports.summarize_characteristics(
        _build_matrix(spark, data_dir, study).as_lists()
    )


def predictor_cooccurrence(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute visit-level co-occurrence of condition predictors, since the mapping's predictor families overlap."""
    return matrix_reports.compute_cooccurrence(
        windows.condition_flags(spark, data_dir, study)
    )
