import json

import pytest

from tests.support import EXPORT_HEADER, format_export_line
from visitrisk.cli import main
from visitrisk.operators.sampling import with_row_ids
from visitrisk.plans.cohort import cohort_attrition
from visitrisk.sources.matrix_files import read_matrix
from visitrisk.streaming.clinical import CohortEnrolment
from visitrisk.streaming.exports import ExportIngest


def make_mapping_args(folder):
    return [
        f"--drug-map={folder}/drug_map.parquet",
        f"--condition-map={folder}/condition_map.parquet",
    ]


def test_check_passes_complete_source_and_fails_empty_source(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["check", f"--source={awkward_dir}"]) == 0
    assert "all required tables and columns are present" in capsys.readouterr().out
    assert main(["check", f"--source={tmp_path}"]) == 1
    assert capsys.readouterr().out.count("is missing") == 7


def test_check_listing_reports_each_database(spark, awkward_dir, capsys):
    assert main(["check-listing", f"--source={awkward_dir}"]) == 1
    lines = capsys.readouterr().out.splitlines()
    assert "complete: all required tables and columns are present" in lines
    assert "sloppy: table death is missing" in lines
    assert sum(line.startswith("system only") for line in lines) == 7 + 12


def test_query_prints_or_writes_results(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "drug_lookup", f"--source={awkward_dir}"]
    assert main(command) == 0 and "atc_code" in capsys.readouterr().out
    assert main([*command, f"--output={tmp_path}/lookup"]) == 0
    assert spark.read.parquet(f"{tmp_path}/lookup").columns == [
        "atc_code",
        "predictor",
        "line_no",
    ]


def test_missing_mapping_exits_with_error_message(spark, awkward_dir, tmp_path, capsys):
    options = [
        f"--source={awkward_dir}",
        f"--output={tmp_path}/out",
        *make_mapping_args(tmp_path),
    ]
    assert main(["extract", *options]) == 2
    assert "The mapping drug_map is missing" in capsys.readouterr().err


def test_load_extract_train_and_score(spark, awkward_dir, tmp_path):
    matrix_dir, model_dir, visits_dir, scores_dir = (
        f"{tmp_path}/{name}" for name in ("matrix", "model", "visits", "scores")
    )
    assert main(["load", f"--source={awkward_dir}", f"--output={tmp_path}/store"]) == 0
    extract_args = ["extract", f"--source={tmp_path}/store", f"--output={matrix_dir}"]
    assert main([*extract_args, *make_mapping_args(awkward_dir)]) == 0
    assert (
        main(
            [
                "train",
                f"--matrix={matrix_dir}",
                f"--output={model_dir}",
                "--trees=4",
                "--folds=2",
            ]
        )
        == 0
    )
    with_row_ids(read_matrix(spark, matrix_dir)[0]).write.parquet(visits_dir)
    assert (
        main(
            [
                "score",
                f"--bundle={model_dir}",
                f"--visits={visits_dir}",
                f"--output={scores_dir}",
            ]
        )
        == 0
    )
    summary = json.loads(
        (tmp_path / "matrix" / "run-000001" / "summary.json").read_text()
    )
    assert (
        spark.read.parquet(scores_dir).dropna(subset="percentile").count()
        == summary["visits"]
    )
    score_new_args = [
        "score-new",
        f"--source={tmp_path}/store",
        f"--bundle={model_dir}",
        "--since=2014-01-01",
    ]
    assert (
        main(
            [
                *score_new_args,
                f"--output={tmp_path}/new",
                *make_mapping_args(awkward_dir),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/new/run-000001/scores").count()
        >= summary["visits"]
    )


def test_stream_ingests_each_export_file_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("monday.tsv", "tuesday.tsv"):
        (tmp_path / "inbox" / name).write_text(
            f"{EXPORT_HEADER}\n{format_export_line(visit_id=1)}\ncut off\n"
        )
        assert (
            main(
                [
                    "stream",
                    "ingest",
                    f"--source={tmp_path}/inbox",
                    f"--output={tmp_path}/out",
                ]
            )
            == 0
        )
    file_stats = sorted(ExportIngest(spark, f"{tmp_path}/out").read().collect())
    assert file_stats == [
        ("monday.tsv", 3, 1, 1, 1, None),
        ("tuesday.tsv", 3, 1, 1, 1, None),
    ]
    assert {
        row.line_id
        for row in ExportIngest(spark, f"{tmp_path}/out").quarantine().collect()
    } == {3}


def test_loaded_store_is_readable_by_streaming_and_batch_queries(
    spark, small_dir, tmp_path
):
    store_dir = f"{tmp_path}/omop"
    assert main(["load", f"--source={small_dir}", f"--output={store_dir}"]) == 0
    assert (
        main(
            [
                "stream",
                "cohort",
                f"--source={store_dir}",
                f"--output={tmp_path}/out",
                "--min-age=60",
            ]
        )
        == 0
    )
    assert [
        row.visit_id
        for row in CohortEnrolment(spark, f"{tmp_path}/out").read().collect()
    ] == [20]
    assert max(cohort_attrition(spark, store_dir).collect()) == (6, "adult", 4, 2)


def test_protocol_file_and_options_apply_to_queries_and_releases(
    spark, small_dir, tmp_path
):
    protocol = {"case_labels": ["potential_cases_fin: 2"], "last_day": "2015-01-01"}
    (tmp_path / "protocol.json").write_text(json.dumps(protocol))
    options = [
        f"--protocol={tmp_path}/protocol.json",
        "--last-day=2016-01-01",
        f"--output={tmp_path}/cohort",
    ]
    assert main(["query", "cohort_visits", f"--source={small_dir}", *options]) == 0
    assert [
        row.visit_id for row in spark.read.parquet(f"{tmp_path}/cohort").collect()
    ] == [10]

    (tmp_path / "partners.json").write_text(json.dumps({"north": {"min_age": 60}}))
    release_args = [
        "release",
        f"--source={small_dir}",
        f"--partners={tmp_path}/partners.json",
    ]
    release_args += [f"--output={tmp_path}/out", *make_mapping_args(small_dir)]
    assert main([*release_args, "--max-predictors=4"]) == 2
    assert main(release_args) == 0
    assert [
        row.age for row in read_matrix(spark, f"{tmp_path}/out/north")[0].collect()
    ] == [68]


@pytest.mark.parametrize(
    "text", ['{"min_ages": 1}', '{"min_age": "1"}', '{"first_day": "soon"}', "[]", "{"]
)
def test_rejects_invalid_protocol(spark, small_dir, tmp_path, text):
    (tmp_path / "protocol.json").write_text(text)
    assert (
        main(
            [
                "query",
                "cohort_visits",
                f"--source={small_dir}",
                f"--protocol={tmp_path}/protocol.json",
            ]
        )
        == 2
    )
