"""Build the study matrix from the clinical database or from a flat export.

Both jobs write the same files, and each run replaces earlier ones (see ``sources.runs``):

    predictors.yaml    the predictor catalogue
    matrix.tsv/        the dense matrix for modelling, without IDs
    columns.json       the catalogue entry for each column in the matrix header
    protocol.json      the study parameters
    visits/            the matrix rows with their IDs, in list form
    malformed_codes/   records with unparseable codes, with the rejection reason
    unreadable_lines/  unparseable lines, with the rejection reason (exports only)
    summary.json       summary counts for the run
"""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from visitrisk.catalogue import Catalogue
from visitrisk.errors import InputError
from visitrisk.jobs.schema_check import require_columns
from visitrisk.operators import export
from visitrisk.operators.code_quality import (
    union_coded_texts,
    extract_export_texts,
    malformed_codes,
)
from visitrisk.operators.lookups import build_catalogue, create_catalogue_df
from visitrisk.operators.matrix import Matrix, build_database_matrix
from visitrisk.session import run_concurrently
from visitrisk.sources.files import SharedPath
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.matrix_files import write_matrix
from visitrisk.sources.runs import new_run
from visitrisk.sources.scratch import materialize, write_table
from visitrisk.sources.tables import ClinicalTables, TableSource
from visitrisk.study import Study

PROTOCOL_FILE = "protocol.json"
SUMMARY_FILE = "summary.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """An extraction run's output directory, matrix in list form, catalogue and summary counts."""

    folder: str
    matrix: DataFrame
    catalogue: Catalogue
    counts: dict[str, int]


def extract_database(
    source: TableSource,
    mappings: Mappings,
    output_dir: str,
    study: Study = Study(),
    strict: bool = False,
) -> ExtractionResult:
    """Write the matrix of the clinical database. With ``strict``, a malformed code stops the run."""
    require_columns(source)
    tables = ClinicalTables.read(source)
    malformed_df = malformed_codes(union_coded_texts(tables))
    matrix = build_database_matrix(tables, mappings, study)
    with new_run(source.spark, output_dir) as run_dir:
        return _deliver(
            matrix, {"malformed_codes": malformed_df}, run_dir, study, strict
        )


def extract_export(
    lines_df: DataFrame,
    mappings: Mappings,
    output_dir: str,
    study: Study = Study(),
    strict: bool = False,
) -> ExtractionResult:
    """Build and write the matrix from the raw export lines returned by ``read_export_files``.

    With ``strict``, an unparseable line or a malformed code fails the run.
    """
    spark = lines_df.sparkSession
    # Parse the lines once, keeping the raw text only for those that fail to parse.
    parsed_df = export.parse_lines(lines_df).withColumn(
        "line", expr("if(status = 'bad', line, NULL)")
    )
    parsed_df, catalogue = run_concurrently(
        spark,
        partial(materialize, parsed_df, "export"),
        partial(build_catalogue, mappings),
    )
    typed_df = export.typed_rows(parsed_df)
    cohort_df = materialize(export.build_cohort_from_rows(typed_df, study), "cohort")
    matrix = export.build_export_matrix(typed_df, cohort_df, mappings, catalogue, study)
    rejects = {
        "unreadable_lines": export.unreadable_lines(parsed_df),
        "malformed_codes": malformed_codes(extract_export_texts(typed_df)),
    }
    with new_run(spark, output_dir) as run_dir:
        return _deliver(matrix, rejects, run_dir, study, strict)


def quarantine(rejected_df: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write rejected records to ``path``. With ``strict``, raise after writing if there are any."""
    quarantined_df = write_table(rejected_df, path)
    if strict and (count := quarantined_df.count()):
        raise InputError(f"{count} records are malformed; they are listed in {path}")
    return quarantined_df


def write_sparse_matrix(matrix: Matrix, output_dir: str) -> DataFrame:
    """Write the sparse rows to ``vectors/`` and the indexed catalogue to ``catalogue/``."""
    spark = matrix.rows.sparkSession
    with new_run(spark, output_dir) as run_dir:
        write_table(
            create_catalogue_df(spark, matrix.catalogue), f"{run_dir}/catalogue"
        )
        return write_table(matrix.as_sparse(), f"{run_dir}/vectors")


def _deliver(
    matrix: Matrix,
    rejects: dict[str, DataFrame],
    run_dir: str,
    study: Study,
    strict: bool,
) -> ExtractionResult:
    spark = matrix.rows.sparkSession
    catalogue = matrix.catalogue

    def quarantine_rejects() -> dict[str, int]:
        quarantined = {
            name: quarantine(rejects[name], f"{run_dir}/{name}", strict)
            for name in rejects
        }
        return {name: df.count() for name, df in quarantined.items()}

    def materialize_matrix() -> Matrix:
        return replace(matrix, rows=materialize(matrix.rows, "matrix"))

    reject_counts, materialized_matrix = run_concurrently(
        spark, quarantine_rejects, materialize_matrix
    )
    visits_df, _, (visit_count, patient_count) = run_concurrently(
        spark,
        lambda: write_table(materialized_matrix.as_lists(), f"{run_dir}/visits"),
        lambda: write_matrix(materialized_matrix.as_dense(), catalogue, run_dir),
        materialized_matrix.rows.agg(F.count("*"), count_distinct("person_id")).first,
    )
    counts = {
        "visits": visit_count,
        "patients": patient_count,
        "drug_predictors": len(catalogue.drugs),
        "condition_predictors": len(catalogue.conditions),
        "predictors": len(catalogue),
        **reject_counts,
    }
    SharedPath(spark, f"{run_dir}/{PROTOCOL_FILE}").write_json(study.to_protocol())
    SharedPath(spark, f"{run_dir}/{SUMMARY_FILE}").write_json(counts)
    logger.info("Wrote the matrix to %s: %s", run_dir, counts)
    return ExtractionResult(run_dir, visits_df, catalogue, counts)
