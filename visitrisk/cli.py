"""Command-line interface with one subcommand per job. Run ``python -m visitrisk --help`` to list them."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from visitrisk.errors import InputError
from visitrisk.jobs import schema_check
from visitrisk.jobs.extract import extract_database, extract_export
from visitrisk.jobs.load import load_store
from visitrisk.jobs.refresh import MatrixStore
from visitrisk.jobs.release import release_matrices
from visitrisk.jobs.score_visits import score_new_visits
from visitrisk.jobs.study_run import run_study
from visitrisk.jobs.train import Experiment, build_model
from visitrisk.models.bundle import Bundle
from visitrisk.models.settings import Grid
from visitrisk.operators.conformance import check_databases
from visitrisk.operators.data_quality import count_rows_per_year
from visitrisk.operators.history import History
from visitrisk.operators.sampling import SEED, TRAIN_FRACTION
from visitrisk.plans.index import all_queries
from visitrisk.session import session_builder
from visitrisk.sources.export_files import read_export_files, stream_export_files
from visitrisk.sources.files import SharedPath
from visitrisk.sources.mappings import MAX_PREDICTORS, Mappings
from visitrisk.sources.tables import (
    CatalogSource,
    ClinicalTables,
    FolderSource,
    JdbcSource,
    TableSource,
)
from visitrisk.streaming import clinical, exports, risk
from visitrisk.study import Study

# Read database credentials from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "VISITRISK_DB_USER", "password": "VISITRISK_DB_PASSWORD"}
SOURCE_HELP = "a folder of Parquet tables, catalog:<database>, or a jdbc: URL"
STREAMING_JOBS = (
    "ingest",
    "events",
    "cohort",
    "profiles",
    "labels",
    "months",
    "deciles",
    "scores",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 for a failed check, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("visitrisk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return args.run(spark, args) or 0
    except (InputError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _check_source(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that a source has every table and column that the extraction reads."""
    schema_errors = schema_check.find_schema_errors(_open_source(spark, args))
    print("\n".join(schema_errors) or "all required tables and columns are present")
    return int(bool(schema_errors))


def _check_listing(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate each database's schema using live column metadata or the schema_columns table."""
    report_df = check_databases(_open_source(spark, args).listing())
    for line in schema_check.format_report_lines(report_df):
        print(line)
    return int(not report_df.where("NOT all_present").isEmpty())


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the seven clinical tables into a folder of typed Parquet tables."""
    store = load_store(_open_source(spark, args), args.output)
    counts_df = count_rows_per_year(ClinicalTables.read(store)).orderBy(
        "table_name", "year"
    )
    for table, year, row_count, patient_count in counts_df.toLocalIterator():
        print(
            f"{table} {year or 'undated'}: {row_count} rows of {patient_count} patients"
        )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the study matrix from the clinical database."""
    mappings = _load_mappings(spark, args)
    extract_database(
        _open_source(spark, args),
        mappings,
        args.output,
        _study(spark, args),
        args.strict,
    )


def _extract_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the study matrix from a hospital's flat export files."""
    mappings = _load_mappings(spark, args)
    lines_df = read_export_files(spark, args.files)
    extract_export(lines_df, mappings, args.output, _study(spark, args), args.strict)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish one matrix per partner, using that partner's protocol."""
    protocols = {
        name: Study.from_protocol(config)
        for name, config in _read_json_object(spark, args.partners).items()
    }
    release_matrices(
        _open_source(spark, args), _load_mappings(spark, args), protocols, args.output
    )


def _refresh_matrix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a stored matrix, or incrementally update it with data loaded since its last refresh."""
    source = _open_source(spark, args)
    mappings = _load_mappings(spark, args)
    MatrixStore(spark, args.output).refresh(
        source, mappings, _study(spark, args), args.loaded_before
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit and evaluate a random forest on a saved matrix, and export the model bundle."""
    experiment = Experiment.from_files(spark, args.matrix, args.train_share, args.seed)
    _print_bundle(build_model(experiment, args.output, _build_param_grid(args)))


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from database to model bundle, resuming any interrupted run."""
    bundle = run_study(
        _open_source(spark, args),
        _load_mappings(spark, args),
        args.output,
        _study(spark, args),
        _build_param_grid(args),
        args.train_share,
        args.seed,
        resume=not args.restart,
    )
    _print_bundle(bundle)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table of visits with a model bundle, or explain their scores."""
    bundle = Bundle.load(spark, args.bundle)
    visits_df = spark.read.parquet(args.visits)
    (
        bundle.explain(visits_df) if args.explain else bundle.assess(visits_df)
    ).write.parquet(args.output)


def _score_new_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the database's visits since a given date with a model bundle."""
    source = _open_source(spark, args)
    mappings = _load_mappings(spark, args)
    bundle = Bundle.load(spark, args.bundle)
    score_new_visits(
        source, mappings, bundle, args.since, args.output, _study(spark, args)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables, and show or write its result."""
    query = all_queries()[args.name]
    study = _study(spark, args)
    if "study" in inspect.signature(query).parameters:
        result_df = query(spark, args.source, study=study)
    elif study == Study():
        result_df = query(spark, args.source)
    else:
        raise InputError(f"The query {args.name} takes no protocol")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the available files, or poll at --interval until stopped."""
    source = FolderSource(spark, args.source)
    output_dir = args.output
    study = _study(spark, args)
    match args.job:
        case "ingest":
            job = exports.ExportIngest(spark, output_dir)
            inputs = [stream_export_files(spark, args.source)]
        case "events":
            job = exports.RepeatEvents(spark, output_dir, study)
            inputs = [stream_export_files(spark, args.source)]
        case "cohort":
            job = clinical.CohortEnrolment(spark, output_dir, study)
            inputs = [source.stream("visit_occurrence"), source.stream("observation")]
            inputs += [source.read("person"), source.read("concept")]
        case "profiles":
            job = clinical.ConditionProfiles(spark, output_dir, study)
            inputs = [
                source.stream("condition_occurrence"),
                source.read("condition_map"),
            ]
        case "labels":
            job = clinical.OutcomeLabels(spark, output_dir)
            history = History.of_cohort(ClinicalTables.read(source), study)
            inputs = [source.stream("condition_occurrence"), history]
        case "months":
            job = clinical.MonthlyCases(spark, output_dir, study)
            inputs = [source.stream("observation")]
        case "deciles":
            job = risk.DecileMonitor(spark, output_dir)
            inputs = [source.stream("site_matrix")]
            job.freeze_cuts(source.read("site_matrix"))
        case "scores" if args.bundle:
            job = risk.ForestScoring(spark, output_dir)
            inputs = [source.stream("site_matrix"), args.bundle]
        case _:
            raise InputError("Streaming scores needs --bundle")
    job.start(*inputs, interval=args.interval).awaitTermination()


def _print_bundle(bundle: Bundle) -> None:
    bundle.metrics.orderBy("split", ascending=False).show(truncate=False)
    bundle.deciles.orderBy("pmin").show(truncate=False)
    bundle.importance.orderBy("rank").show(10, truncate=False)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if args.source.startswith("jdbc:"):
        env_values = {
            key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
        }
        credentials = {
            key: value for key, value in env_values.items() if value is not None
        }
        return JdbcSource(spark, args.source, args.schema, credentials)
    if args.source.startswith("catalog:"):
        return CatalogSource(spark, args.source.removeprefix("catalog:"))
    return FolderSource(spark, args.source)


def _load_mappings(spark: SparkSession, args: argparse.Namespace) -> Mappings:
    mappings = Mappings.from_files(spark, args.drug_map, args.condition_map)
    return replace(mappings, max_predictors=args.max_predictors)


def _study(spark: SparkSession, args: argparse.Namespace) -> Study:
    """Build the study configuration. CLI options override the protocol file, which overrides the defaults."""
    overrides = {
        name: value
        for name in Study().to_protocol()
        if (value := getattr(args, name)) is not None
    }
    return Study.from_protocol(
        (_read_json_object(spark, args.protocol) if args.protocol else {}) | overrides
    )


def _read_json_object(spark: SparkSession, path: str) -> dict:
    try:
        content = json.loads(SharedPath(spark, path).read_text())
    except (FileNotFoundError, ValueError) as error:
        raise InputError(f"Cannot read {path}: {error}") from error
    if not isinstance(content, dict):
        raise InputError(f"Expected a JSON object in {path}")
    return content


def _build_param_grid(args: argparse.Namespace) -> Grid:
    param_values = tuple(args.trees), tuple(args.min_split), tuple(args.max_depth)
    return Grid(*param_values, args.folds, args.max_tuning_rows)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--source", required=True, help=SOURCE_HELP)
    command.add_argument(
        "--schema", default="public", help="the schema of a jdbc: source"
    )


def _add_mapping_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--drug-map", required=True, help="a tab-separated file or .parquet table"
    )
    command.add_argument("--condition-map", required=True, help="likewise")
    command.add_argument(
        "--max-predictors",
        type=int,
        default=MAX_PREDICTORS,
        help="refuse wider matrices",
    )


def _add_study_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--protocol", help="a JSON file with any of the following, such as min_age"
    )
    command.add_argument("--case-labels", nargs="+")
    command.add_argument(
        "--emergency-concept", type=int, help="the care setting of the cohort"
    )
    command.add_argument("--suicide-concept", type=int)
    command.add_argument("--first-day", help="as yyyy-mm-dd")
    command.add_argument("--last-day")
    command.add_argument("--min-age", type=int)
    command.add_argument("--lookback-months", type=int)
    command.add_argument("--follow-up-months", type=int)


def _add_protocol_options(command: argparse.ArgumentParser) -> None:
    _add_mapping_options(command)
    _add_study_options(command)


def _add_model_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--trees", type=int, nargs="+", default=Grid.trees)
    command.add_argument("--min-split", type=int, nargs="+", default=Grid.min_split)
    command.add_argument(
        "--max-depth", type=int, nargs="+", default=Grid.max_depth, help="0: none"
    )
    command.add_argument("--folds", type=int, default=Grid.folds)
    command.add_argument("--max-tuning-rows", type=int, default=Grid.max_rows)
    command.add_argument("--train-share", type=float, default=TRAIN_FRACTION)
    command.add_argument("--seed", type=int, default=SEED)


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="the folder to write to")


def _add_strict_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on any malformed record"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visitrisk")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name, handler, *option_groups) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    add("check", _check_source, _add_source_options)
    add("check-listing", _check_listing, _add_source_options)
    add("load", _load, _add_source_options, _add_output_option)
    add(
        "extract",
        _extract,
        _add_source_options,
        _add_protocol_options,
        _add_output_option,
        _add_strict_option,
    )

    export = add(
        "extract-export",
        _extract_export,
        _add_protocol_options,
        _add_output_option,
        _add_strict_option,
    )
    export.add_argument(
        "--files", required=True, help="an export file, a folder or a pattern"
    )

    release = add(
        "release",
        _release,
        _add_source_options,
        _add_mapping_options,
        _add_output_option,
    )
    release.add_argument(
        "--partners", required=True, help="a JSON file with a protocol per partner name"
    )

    refresh = add(
        "refresh",
        _refresh_matrix,
        _add_source_options,
        _add_protocol_options,
        _add_output_option,
    )
    refresh.add_argument(
        "--loaded-before", type=_parse_timestamp, help="leave out later loads (UTC)"
    )

    train = add("train", _train, _add_model_options, _add_output_option)
    train.add_argument(
        "--matrix", required=True, help="the output folder of an extraction"
    )

    study = add(
        "study",
        _run_study,
        _add_source_options,
        _add_protocol_options,
        _add_model_options,
        _add_output_option,
    )
    study.add_argument(
        "--restart", action="store_true", help="redo the finished stages too"
    )

    score = add("score", _score, _add_output_option)
    score.add_argument("--bundle", required=True)
    score.add_argument(
        "--visits", required=True, help="needs row_id and the bundle's predictors"
    )
    score.add_argument("--explain", action="store_true")

    score_new = add(
        "score-new",
        _score_new_visits,
        _add_source_options,
        _add_protocol_options,
        _add_output_option,
    )
    score_new.add_argument("--bundle", required=True)
    score_new.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="the first visit end to score",
    )

    query = add("query", _run_query, _add_study_options)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--source", required=True, help="a folder of Parquet tables")
    query.add_argument(
        "--output", help="a new Parquet table to write the whole result to"
    )

    stream = add("stream", _run_stream, _add_study_options, _add_output_option)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--source",
        required=True,
        help="export files (ingest, events) or Parquet tables",
    )
    stream.add_argument(
        "--interval", help="how often to look for new files, such as '5 minutes'"
    )
    stream.add_argument("--bundle", help="the model for scores")
    return parser
