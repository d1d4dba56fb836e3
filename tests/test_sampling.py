from collections import Counter

import pytest
from pyspark.sql.functions import desc

from visitrisk.operators.cohort import compute_train_test_overlap
from visitrisk.operators.sampling import with_folds, with_row_ids, with_split
from visitrisk.plans.cohort import cohort_visits, split_patient_overlap
from visitrisk.plans.modelling import stratified_folds, train_test_split
from visitrisk.sources.literals import create_literal_df


def labelled(spark, num_negatives, num_positives):
    df = spark.range(num_negatives + num_positives)
    return df.selectExpr(
        "id * 1000003 - 7 AS row_id", f"smallint(id >= {num_negatives}) AS outcome"
    )


def assert_balanced_folds(rows):
    outcome_groups = [
        [row for row in rows if row.outcome == outcome] for outcome in (0, 1)
    ]
    for group in [rows, *outcome_groups]:
        fold_sizes = [sum(row.fold == fold for row in group) for fold in range(5)]
        assert sum(fold_sizes) == len(group)
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 35, 100_001])
def test_split_sizes_are_exact(spark, rows):
    split_sizes = Counter(
        dict(with_split(labelled(spark, rows, 0)).groupBy("split").count().collect())
    )
    assert (split_sizes["train"], split_sizes["test"]) == (
        rows * 4 // 5,
        rows - rows * 4 // 5,
    )


def test_train_size_has_no_floating_point_rounding_error(spark):
    assert (
        with_split(labelled(spark, 100, 0), 0.29).where("split = 'train'").count() == 29
    )


@pytest.mark.parametrize("assign", [with_split, with_folds])
def test_assignment_depends_on_seed_not_partitioning_or_row_order(spark, assign):
    df = labelled(spark, 700, 300)
    baseline = sorted(assign(df).collect())
    assert (
        sorted(assign(df.repartition(3).sortWithinPartitions(desc("row_id"))).collect())
        == baseline
    )
    assert sorted(assign(df, seed=1).collect()) != baseline


def test_train_fraction_is_consistent_across_groups(spark, data_dir):
    split_pdf = (
        train_test_split(spark, data_dir)
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )
    for group_key in (split_pdf.site, split_pdf.outcome, split_pdf.index // 1000):
        group_stats = (
            (split_pdf.split == "train").groupby(group_key).agg(["size", "mean"])
        )
        assert (
            group_stats[group_stats["size"] >= 1000]["mean"].between(0.74, 0.86).all()
        )


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (2, 2), (4, 3), (0, 11), (13, 9), (5003, 1004)]
)
def test_folds_are_balanced_per_outcome_and_overall(spark, sizes):
    assert_balanced_folds(with_folds(labelled(spark, *sizes)).collect())


def test_site_matrix_folds_are_balanced(spark, data_dir):
    assert_balanced_folds(stratified_folds(spark, data_dir).collect())


def test_row_ids_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr(
        "least(id, 600) AS `a.b`", "if(id < 5, NULL, 1) AS age"
    )
    rows_with_ids = with_row_ids(df, copies_per_task=64).collect()
    assert Counter(row[1:] for row in rows_with_ids) == Counter(df.collect())
    assert len({row.row_id for row in rows_with_ids}) == 1000
    assert set(with_row_ids(df.repartition(3)).collect()) == set(rows_with_ids)


def test_train_test_overlap_is_counted_by_category(spark):
    train_rows = [(1, 10), (2, 20), (4, 40)]
    test_rows = [(1, 10), (1, 11), (1, 11), (2, 21), (3, 30), (3, 31)]
    rows = [(*row, "train") for row in train_rows] + [
        (*row, "test") for row in test_rows
    ]
    overlap_df = compute_train_test_overlap(
        create_literal_df(spark, rows, "person_id int, visit_id int, split string")
    )
    assert sorted(overlap_df.collect()) == [
        ("none", 2, 1),
        ("same_patient", 3, 2),
        ("same_visit", 1, 1),
    ]


def test_overlap_accounts_for_every_test_row(spark, awkward_dir):
    row_count = cohort_visits(spark, awkward_dir).count()
    overlap_rows = split_patient_overlap(spark, awkward_dir).collect()
    assert sum(row.test_rows for row in overlap_rows) == row_count - row_count * 4 // 5
