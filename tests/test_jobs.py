import json
import re
import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.small_study import make_small_tables
from tests.support import (
    assert_same_rows,
    auc,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from visitrisk import Study
from visitrisk.errors import InputError
from visitrisk.jobs.extract import extract_database
from visitrisk.jobs.load import load_store
from visitrisk.jobs.refresh import INCREMENTAL_TABLES, MatrixStore, filter_to_patients
from visitrisk.jobs.release import read_release, release_matrices
from visitrisk.operators.matrix import build_database_matrix
from visitrisk.plans import modelling
from visitrisk.plans.cohort_sql import STUDY_PERIOD
from visitrisk.plans.mappings_sql import CODE_QUARANTINE, PREDICTOR_CATALOGUE
from visitrisk.plans.matrix_sql import DATABASE_TO_MATRIX
from visitrisk.sources.files import SharedPath
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.matrix_files import read_matrix
from visitrisk.sources.runs import resolve_latest_run
from visitrisk.sources.schemas import CLINICAL_SCHEMAS
from visitrisk.sources.scratch import materialize
from visitrisk.sources.tables import ClinicalTables, FolderSource


@pytest.fixture
def source(spark, awkward_dir):
    return FolderSource(spark, awkward_dir)


@pytest.fixture
def mappings(source):
    return Mappings.read(source)


@pytest.fixture
def incomplete(spark, awkward_dir, tmp_path):
    folder = tmp_path / "incomplete"
    shutil.copytree(awkward_dir, folder, ignore=shutil.ignore_patterns("death.parquet"))
    person = pq.read_table(folder / "person.parquet").drop_columns("year_of_birth")
    pq.write_table(person, folder / "person.parquet")
    return FolderSource(spark, str(folder))


def stop(*_):
    raise InterruptedError


def test_second_extraction_replaces_the_first(spark, source, mappings, tmp_path):
    first_result = extract_database(source, mappings, str(tmp_path), Study(min_age=0))
    result = extract_database(source, mappings, str(tmp_path))

    expected = run_sql(DATABASE_TO_MATRIX, source.folder)
    assert_same_rows(result.matrix, expected)
    dense_df, catalogue = read_matrix(spark, str(tmp_path))
    assert (dense_df.count(), catalogue) == (len(expected), result.catalogue)
    malformed_df = spark.read.parquet(f"{result.folder}/malformed_codes")
    assert_same_rows(malformed_df, run_sql(CODE_QUARANTINE, source.folder))
    assert json.loads(Path(result.folder, "summary.json").read_text()) == result.counts
    assert first_result.counts["visits"] > result.counts["visits"] == len(expected)
    assert result.counts["patients"] == len(expected["person_id"].unique())


def test_strict_extraction_lists_malformed_codes_and_writes_no_matrix(
    source, mappings, tmp_path
):
    with pytest.raises(InputError, match="records are malformed"):
        extract_database(source, mappings, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.glob("run-*/*")] == ["malformed_codes"]


def test_reloading_store_does_not_duplicate_rows(source, tmp_path):
    first_store = load_store(source, str(tmp_path))
    store = load_store(source, str(tmp_path))
    assert (
        resolve_latest_run(source.spark, str(tmp_path))
        == store.folder
        != first_store.folder
    )
    for table in CLINICAL_SCHEMAS:
        assert_same_rows(store.read(table), source.read(table))


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, source, mappings, tmp_path
):
    store = MatrixStore(spark, str(tmp_path))
    first_cutoff = datetime(2016, 3, 1, tzinfo=UTC)
    second_cutoff = datetime(2019, 7, 1, tzinfo=UTC)
    store.refresh(source, mappings, loaded_before=first_cutoff)
    snapshot = collect_sorted_rows(store.read()), store.newest_loads()
    assert max(store.newest_loads().values()) < first_cutoff

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_json", stop)
        store.refresh(source, mappings)
    assert (collect_sorted_rows(store.read()), store.newest_loads()) == snapshot

    store.refresh(source, mappings, loaded_before=second_cutoff)
    current_version = store.refresh(source, mappings)
    assert (
        store.refresh(source, mappings, loaded_before=second_cutoff) == current_version
    )
    store.refresh(source, mappings)
    assert_same_rows(store.read(), run_sql(DATABASE_TO_MATRIX, source.folder))
    assert {
        row.change for row in store.read(changes_since=current_version).collect()
    } == {"unchanged"}


@pytest.mark.parametrize("landed", [0, 1], ids=["table by table", "file by file"])
def test_refresh_ingests_late_arriving_rows_from_same_load(spark, tmp_path, landed):
    store = MatrixStore(spark, f"{tmp_path}/store")
    tables = make_small_tables()
    partial_tables = tables | {
        "condition_occurrence": tables["condition_occurrence"][:landed]
    }
    for step, rows in enumerate([partial_tables, tables]):
        source = FolderSource(spark, write_tables(tmp_path / str(step), **rows))
        store.refresh(source, Mappings.read(source))
        assert_same_rows(store.read(), run_sql(DATABASE_TO_MATRIX, source.folder))


def test_refresh_processes_only_affected_patients(spark, small_dir, capsys):
    source = FolderSource(spark, small_dir)
    filtered_tables = filter_to_patients(
        ClinicalTables.read(source), spark.sql("SELECT 2L AS person_id")
    )
    for table, ids in zip(INCREMENTAL_TABLES, [[20, 21], [4], [5, 6], [2, 2], [4, 5]]):
        key, *_ = CLINICAL_SCHEMAS[table]
        assert (
            sorted(row[key] for row in getattr(filtered_tables, table).collect()) == ids
        )

    build_database_matrix(filtered_tables, Mappings.read(source)).rows.explain("cost")
    plan = capsys.readouterr().out.partition("== Physical Plan ==")[0]
    for column in ("drug_exposure_id", "observation_id"):
        operators_above_scan = re.findall(
            r"Aggregate|Join \w+", plan.partition(f"Relation [{column}")[0]
        )
        assert operators_above_scan[-1] == "Join LeftSemi"


def test_refresh_rejects_changed_mappings_or_study(spark, source, mappings, tmp_path):
    store = MatrixStore(spark, str(tmp_path))
    store.refresh(source, mappings, loaded_before=datetime(2016, 3, 1, tzinfo=UTC))
    with pytest.raises(InputError, match="other mappings or another study"):
        store.refresh(
            source, replace(mappings, drug_map=mappings.drug_map.where("line_no > 50"))
        )
    with pytest.raises(InputError, match="other mappings or another study"):
        store.refresh(source, mappings, Study(min_age=16))


def test_full_study_run_accounts_for_every_matrix_row(spark, awkward_dir):
    test, train = sorted(modelling.full_study_run(spark, awkward_dir).collect())
    outcomes = run_sql(DATABASE_TO_MATRIX, awkward_dir)["outcome"].to_pylist()
    assert (train.n, train.n + test.n) == (len(outcomes) * 4 // 5, len(outcomes))
    assert train.tp + train.fn + test.tp + test.fn == sum(outcomes)
    assert train.predictors == len(run_sql(PREDICTOR_CATALOGUE, awkward_dir))


def test_partner_path_resolves_to_latest_completed_release(spark, small_dir, tmp_path):
    def publish_release(**protocol):
        source = FolderSource(spark, small_dir)
        release_matrices(
            source,
            Mappings.read(source),
            {"north": Study.from_protocol(protocol)},
            str(tmp_path),
        )

    publish_release()
    publish_release(min_age=10)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_json", stop)
        publish_release(min_age=60)
    assert (tmp_path / "north" / "LATEST").read_text() == "run-000002\n"
    assert (
        json.loads((tmp_path / "north" / "run-000002" / "protocol.json").read_text())[
            "min_age"
        ]
        == 10
    )
    assert sorted(
        row.age for row in read_release(spark, f"{tmp_path}/north").collect()
    ) == [11, 25, 25, 25, 26, 68]


def test_new_visits_are_scored_against_training_percentiles(spark, large_dir):
    scored_df = materialize(modelling.new_visit_risk_scores(spark, large_dir), "test")
    new_visits_sql = DATABASE_TO_MATRIX.replace(STUDY_PERIOD, ">= DATE '2020-01-01'")
    for split_filter, statement in (
        ("split = 'new'", new_visits_sql),
        ("split != 'new'", DATABASE_TO_MATRIX),
    ):
        predictors = scored_df.where(split_filter).drop(
            "split", "probability", "percentile"
        )
        assert_same_rows(
            predictors, run_sql(statement, large_dir).drop_columns("outcome")
        )
    rows = scored_df.toPandas()
    train_scores = rows.probability[rows.split == "train"]
    assert len(train_scores) == (rows.split != "new").sum() * 4 // 5
    cut_points = np.percentile(train_scores, range(1, 100))
    lower, upper = (
        1 + np.searchsorted(cut_points, rows.probability + epsilon)
        for epsilon in (-1e-12, 1e-12)
    )
    assert rows.percentile.between(lower, upper).all()

    outcomes = (
        run_sql(DATABASE_TO_MATRIX, large_dir)
        .select(["visit_id", "observation", "outcome"])
        .to_pandas()
    )
    assert (
        len(train_scores) >= 2000
        and auc(rows[rows.split == "train"].merge(outcomes)) > 0.65
    )
