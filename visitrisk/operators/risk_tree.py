"""Fit a single interpretable decision tree that shows the main risk groups in a matrix.

The tree grows one level per pass. Spark aggregates the rows into a histogram per node and predictor
and returns each predictor's best thresholds. These few candidate splits are then compared as exact
fractions, so floating-point rounding never determines which split is chosen.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from visitrisk.catalogue import OUTCOME, Catalogue
from visitrisk.functions.flag_sets import FLAGS_PER_WORD, pack_row
from visitrisk.operators.partitions import repartition_small_input
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.scratch import materialize

# Splits within this relative tolerance of the floating-point best could be the best in exact arithmetic.
ROUNDING_TOLERANCE = 1e-12


@dataclass
class _Node:
    positives: int
    negatives: int
    position: int | None = None
    threshold: int | None = None

    @property
    def n(self) -> int:
        return self.positives + self.negatives

    def impurity(self, root: "_Node") -> Fraction:
        """Return ``P * N / (P + N)``, weighting each row by the inverse of its class count at the root."""
        weight = self.positives * root.negatives + self.negatives * root.positives
        return Fraction(self.positives * self.negatives, weight)

    def children(self, split: Row) -> tuple["_Node", "_Node"]:
        right = _Node(split.right_positives, split.right_negatives)
        return (
            _Node(self.positives - right.positives, self.negatives - right.negatives),
            right,
        )


def fit_risk_tree(
    matrix_df: DataFrame,
    catalogue: Catalogue,
    max_depth: int = 6,
    min_samples_split: int = 20,
) -> DataFrame:
    """Fit a tree using Gini impurity and balanced class weights, and return one row per node.

    The root is node 1. Node k sends rows with ``feature <= threshold`` to node 2k and the others
    to 2k + 1. Ties between splits are broken by the earlier predictor, then the lower threshold.
    """
    packed_df = matrix_df.select(OUTCOME, pack_row(catalogue).alias("packed"))
    train_df = materialize(repartition_small_input(packed_df), "tree-rows")
    class_counts = dict(train_df.groupBy(OUTCOME).count().collect())
    tree = {1: _Node(class_counts.get(1, 0), class_counts.get(0, 0))}
    for depth in range(max_depth):
        frontier = [
            node_id
            for node_id, node in tree.items()
            if _node_depth(node_id) == depth
            and node.n >= min_samples_split
            and node.positives
            and node.negatives
        ]
        if not frontier:
            break
        candidates = _find_candidate_splits(
            train_df, catalogue, tree, frontier
        ).collect()
        for node_id in frontier:
            _apply_best_split(
                tree, node_id, [row for row in candidates if row.node == node_id]
            )

    feature_names = dict(enumerate(catalogue.columns))
    return create_literal_df(
        matrix_df.sparkSession,
        [
            (
                node_id,
                _node_depth(node_id),
                node.n,
                node.positives,
                feature_names.get(node.position),
                node.threshold,
            )
            for node_id, node in tree.items()
        ],
        "node int, depth int, n bigint, positives bigint, feature string, threshold bigint",
    )


def _node_depth(node_id: int) -> int:
    return node_id.bit_length() - 1


def _feature_value_sql(position_sql: str, flag_offset: int) -> str:
    """Build the SQL that extracts one predictor's value from a packed row."""
    flag_index = f"({position_sql} - {flag_offset})"
    word = f"packed[{flag_offset} + {flag_index} div {FLAGS_PER_WORD}]"
    return f"if({flag_index} < 0, packed[{position_sql}], bit_get({word}, {flag_index} % {FLAGS_PER_WORD}))"


def _apply_best_split(
    tree: dict[int, _Node], node_id: int, candidates: list[Row]
) -> None:
    """Apply a node's best candidate split, if it reduces the node's impurity."""
    node, root = tree[node_id], tree[1]

    def compute_split_impurity(split: Row) -> Fraction:
        return sum(child.impurity(root) for child in node.children(split))

    ranked = sorted(
        candidates,
        key=lambda row: (compute_split_impurity(row), row.position, row.threshold),
    )
    if ranked and compute_split_impurity(best := ranked[0]) < node.impurity(root):
        node.position, node.threshold = best.position, best.threshold
        tree[2 * node_id], tree[2 * node_id + 1] = node.children(best)


def _node_field_sql(tree: dict[int, _Node], node_ids: list[int], field: str) -> str:
    """Build the SQL that looks up a field of the row's ``node``; null for nodes not in ``node_ids``."""
    entries = ", ".join(
        f"{node_id}, {getattr(tree[node_id], field)}L" for node_id in node_ids
    )
    return f"cast(map({entries}) AS map<int, bigint>)[node]"


def _node_routing_sql(tree: dict[int, _Node], flag_offset: int, depth: int) -> str:
    """Build the SQL that routes a packed row to its node at ``depth``; null if it hits a leaf earlier.

    The tree is embedded only as literals, so Spark generates and compiles code once for all levels.
    """
    split_node_ids = [
        node_id for node_id, node in tree.items() if node.position is not None
    ]
    value = _feature_value_sql(
        _node_field_sql(tree, split_node_ids, "position"), flag_offset
    )
    next_node = f"2 * node + int({value} > {_node_field_sql(tree, split_node_ids, 'threshold')})"
    return f"aggregate(array_repeat(0, {depth}), 1, (node, level) -> {next_node})"


def _find_candidate_splits(
    df: DataFrame, catalogue: Catalogue, tree: dict[int, _Node], frontier: list[int]
) -> DataFrame:
    """Find the potentially optimal thresholds for each frontier node and predictor.

    Each histogram value defines a split that sends it and all higher values to the right child. The
    left child's counts are derived from the node totals, so a flag's zeros need not be counted.
    """
    flag_offset = len(catalogue.generic)
    partition_clause = "PARTITION BY node, position"

    def left_count_sql(field: str) -> str:
        return f"({_node_field_sql(tree, frontier, field)} - right_{field})"

    def impurity_sql(positives: str, negatives: str) -> str:
        weight = (
            f"{positives} * {tree[1].negatives}D + {negatives} * {tree[1].positives}D"
        )
        return f"try_divide(double({positives}) * {negatives}, {weight})"

    left_impurity = impurity_sql(
        left_count_sql("positives"), left_count_sql("negatives")
    )
    right_impurity = impurity_sql("right_positives", "right_negatives")
    return (
        df.selectExpr(
            "*",
            f"{_node_routing_sql(tree, flag_offset, _node_depth(frontier[0]))} AS node",
        )
        .selectExpr("*", f"explode(sequence(0, {len(catalogue) - 1})) AS position")
        .selectExpr("*", f"{_feature_value_sql('position', flag_offset)} AS value")
        .where(f"position < {flag_offset} OR value = 1")
        .groupBy("node", "position", "value")
        .agg(
            expr(f"sum({OUTCOME}) AS positives"),
            expr(f"sum(1 - {OUTCOME}) AS negatives"),
        )
        .selectExpr(
            "node",
            "position",
            f"sum(positives) OVER ({partition_clause} ORDER BY value DESC) AS right_positives",
            f"sum(negatives) OVER ({partition_clause} ORDER BY value DESC) AS right_negatives",
            f"lead(value) OVER ({partition_clause} ORDER BY value DESC) AS next_lower",
        )
        .selectExpr(
            "*",
            f"if(position < {flag_offset}, next_lower, 0) AS threshold",
            f"{left_impurity} + {right_impurity} AS impurity",
        )
        .where("threshold IS NOT NULL")
        .selectExpr("*", f"min(impurity) OVER ({partition_clause}) AS least_impurity")
        .where(f"impurity <= least_impurity * {1 + ROUNDING_TOLERANCE}D")
    )
