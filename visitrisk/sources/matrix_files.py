"""Read and write the TSV feature matrix and predictor catalogue passed from extraction to modelling."""

import json

from pyspark.sql import DataFrame, SparkSession

from visitrisk.catalogue import PREDICTOR_KINDS, Catalogue
from visitrisk.errors import InputError
from visitrisk.sources.files import SharedPath
from visitrisk.sources.runs import resolve_latest_run
from visitrisk.sources.schemas import to_ddl, quoted

try:
    import yaml
except ImportError:
    yaml = None

CATALOGUE_FILE = "predictors.yaml"
COLUMNS_FILE = "columns.json"
MATRIX_FILES = "matrix.tsv"

# Leading and trailing whitespace is significant in predictor names.
_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalogue(spark: SparkSession, catalogue: Catalogue, folder: str) -> None:
    """Write the three predictor lists to a single file in the JSON subset of YAML."""
    predictors = {kind: getattr(catalogue, kind) for kind in PREDICTOR_KINDS}
    SharedPath(spark, f"{folder}/{CATALOGUE_FILE}").write_json(predictors)


def read_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Read a predictor catalogue. Hand-written block-style YAML requires PyYAML."""
    path = SharedPath(spark, f"{folder}/{CATALOGUE_FILE}")
    if not path.exists():
        raise InputError(f"The predictor catalogue is missing: nothing found at {path}")
    text = path.read_text()
    try:
        predictors = json.loads(text)
    except json.JSONDecodeError as error:
        if yaml is None:
            raise InputError(
                f"{path} is not JSON; install PyYAML to read other YAML"
            ) from error
        predictors = yaml.safe_load(text)
    if not isinstance(predictors, dict) or any(
        not isinstance(predictors.get(kind), list) for kind in PREDICTOR_KINDS
    ):
        raise InputError(f"{path} must hold the lists {', '.join(PREDICTOR_KINDS)}")
    return Catalogue(
        **{kind: tuple(map(str, predictors[kind])) for kind in PREDICTOR_KINDS}
    )


def write_matrix(matrix: DataFrame, catalogue: Catalogue, folder: str) -> None:
    """Write the catalogue and the matching columns of a dense matrix. Neither output may already exist.

    The matrix is a directory of part files, each with a header, so tasks can write in parallel.
    ``columns.json`` maps each predictor column to the predictor's kind and exact name.
    """
    output_df = matrix.selectExpr(*map(quoted, catalogue.matrix_schema))
    output_df.write.csv(f"{folder}/{MATRIX_FILES}", header=True, **_TSV_OPTIONS)
    write_catalogue(matrix.sparkSession, catalogue, folder)
    metadata = {
        column: predictor._asdict()
        for column, predictor in zip(catalogue.columns, catalogue.predictors)
    }
    SharedPath(matrix.sparkSession, f"{folder}/{COLUMNS_FILE}").write_json(metadata)


def read_matrix(spark: SparkSession, folder: str) -> tuple[DataFrame, Catalogue]:
    """Read a matrix from a single file or a directory of part files, using its catalogue's schema.

    The first header is validated eagerly; Spark validates the others as it reads each file.
    """
    folder = resolve_latest_run(spark, folder)
    catalogue = read_catalogue(spark, folder)
    path = SharedPath(spark, f"{folder}/{MATRIX_FILES}")
    if not path.exists():
        raise InputError(f"The matrix is missing: nothing found at {path}")
    if path.is_folder() and (path / "_temporary").exists():
        raise InputError(f"The matrix at {path} was not written to the end")
    _validate_header(spark, str(path), list(catalogue.matrix_schema))
    matrix = spark.read.csv(
        str(path),
        schema=to_ddl(catalogue.matrix_schema),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_TSV_OPTIONS,
    )
    return matrix, catalogue


def _validate_header(spark: SparkSession, path: str, columns: list[str]) -> None:
    # Read one extra field to detect unexpected trailing columns.
    expected_header = [*columns, None]
    string_schema = to_ddl(
        {str(position): "string" for position in range(len(expected_header))}
    )
    header = spark.read.csv(path, schema=string_schema, **_TSV_OPTIONS).first()
    if header is None:
        raise InputError(f"The matrix at {path} has no header")
    for position, (actual, expected) in enumerate(zip(header, expected_header)):
        if actual != expected:
            raise InputError(
                f"Header and catalogue disagree in column {position} of {path}: "
                f"found {actual!r}, expected {expected!r}"
            )
