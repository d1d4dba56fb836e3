from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from visitrisk.catalogue import Catalogue
from visitrisk.operators.risk_tree import fit_risk_tree
from visitrisk.plans.inputs import SITE_CATALOGUE
from visitrisk.plans.modelling import gini_risk_tree
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.schemas import to_ddl


def fit_brute_force_tree(matrix_pdf):
    """Fit a reference tree by trying every predictor and threshold at each node, using exact arithmetic."""
    features = matrix_pdf[SITE_CATALOGUE.columns].to_numpy()
    outcomes = matrix_pdf.outcome.to_numpy()
    class_counts = np.bincount(outcomes).tolist()

    def gini_impurity(indices):
        negative, positive = map(
            Fraction, np.bincount(outcomes[indices], minlength=2).tolist(), class_counts
        )
        return positive * negative / (positive + negative)

    def build_subtree(node_id, depth, indices):
        splits = [
            (
                gini_impurity(indices[column <= threshold])
                + gini_impurity(indices[column > threshold]),
                feature_index,
                threshold,
            )
            for feature_index, column in enumerate(features[indices].T)
            for threshold in np.unique(column)[:-1]
            if depth < 6 and len(indices) >= 20
        ]
        node_stats = (node_id, depth, len(indices), outcomes[indices].sum())
        if not splits or min(splits)[0] >= gini_impurity(indices):
            return [(*node_stats, None, None)]
        _, feature_index, threshold = min(splits)
        left_mask = features[indices, feature_index] <= threshold
        return [
            (*node_stats, SITE_CATALOGUE.columns[feature_index], threshold),
            *build_subtree(2 * node_id, depth + 1, indices[left_mask]),
            *build_subtree(2 * node_id + 1, depth + 1, indices[~left_mask]),
        ]

    return sorted(build_subtree(1, 0, np.arange(len(matrix_pdf))))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_tree_matches_brute_force_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = fit_brute_force_tree(
        pq.read_table(f"{folder}/site_matrix.parquet").to_pandas()
    )
    assert sorted(gini_risk_tree(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    "outcomes", [(0, 0, 0, 0), (0, 1, 1, 0)], ids=["one class", "no gain"]
)
def test_root_is_leaf_when_no_split_reduces_impurity(spark, outcomes):
    catalogue = Catalogue(drugs=("lithium",), conditions=())
    rows = [[i // 2, 40, 0, i % 2, outcome] for i, outcome in enumerate(outcomes)]
    matrix_df = create_literal_df(spark, rows * 10, to_ddl(catalogue.matrix_schema))
    assert fit_risk_tree(matrix_df, catalogue).collect() == [
        (1, 0, 40, 10 * sum(outcomes), None, None)
    ]
