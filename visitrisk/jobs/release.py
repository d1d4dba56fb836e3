"""Publish one matrix per partner, each extracted under that partner's own protocol."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, when, zip_with

from visitrisk.catalogue import OUTCOME
from visitrisk.errors import InputError
from visitrisk.functions.arrays import string_array_literal
from visitrisk.jobs.extract import extract_database
from visitrisk.operators.predictor_stats import as_array
from visitrisk.sources.files import SharedPath
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.matrix_files import COLUMNS_FILE, read_matrix
from visitrisk.sources.runs import resolve_latest_run
from visitrisk.sources.tables import TableSource
from visitrisk.study import Study


def release_matrices(
    source: TableSource,
    mappings: Mappings,
    protocols: Mapping[str, Study],
    output_dir: str,
) -> dict[str, str]:
    """Run the extraction for each partner and return each partner's stable location under ``output_dir``.

    The ``LATEST`` file in a location points to its latest completed run, even after a rerun or interruption.
    """
    if invalid_names := [
        partner for partner in protocols if not re.fullmatch(r"[^\W_][\w-]*", partner)
    ]:
        raise InputError(f"These partner names cannot name a folder: {invalid_names}")
    locations = {partner: f"{output_dir}/{partner}" for partner in protocols}
    for partner, study in protocols.items():
        extract_database(source, mappings, locations[partner], study)
    return locations


def read_release(spark: SparkSession, location: str) -> DataFrame:
    """Read a published matrix, converting the flags set in each row to arrays of exact catalogue names."""
    run_dir = resolve_latest_run(spark, location)
    matrix, catalogue = read_matrix(spark, run_dir)
    column_metadata = SharedPath(spark, f"{run_dir}/{COLUMNS_FILE}").read_record()
    if list(column_metadata) != catalogue.columns:
        raise InputError(
            f"{COLUMNS_FILE} in {run_dir} is missing or does not fit the matrix"
        )

    def decode_flags(kind: str) -> Column:
        entries = sorted(
            (meta["name"], column)
            for column, meta in column_metadata.items()
            if meta["kind"] == kind
        )
        names = string_array_literal([name for name, _ in entries])
        flags = as_array([column for _, column in entries])
        return array_compact(
            zip_with(names, flags, lambda name, flag: when(flag == 1, name))
        ).alias(kind)

    return matrix.select(
        *catalogue.generic, decode_flags("drugs"), decode_flags("conditions"), OUTCOME
    )
