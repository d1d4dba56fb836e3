"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from visitrisk.llm.tables import Materializer
from visitrisk.operators.joins import lookup_join
from visitrisk.session import ship_library

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted. Each iteration contracts a bounded number of edges
    within each partition, then merges the results across partitions with a large-star and a small-star
    step (Kiveris et al., 2014). These steps use only partial aggregates and joins that Spark can split,
    so no single task receives all edges of a node or component.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("node", "component").select(
        col("node").cast("long"), col("component").cast("long")
    )
    while True:
        edges = materialize(edges)
        n_tasks = max(1, ceil(edges.count() / edges_per_task))
        edges = materialize(
            edges.repartition(n_tasks).mapInArrow(
                _contract_partition_edges, "node bigint, component bigint"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def add_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each node in ``node_col``; an isolated node is its own component."""
    labelled = lookup_join(
        df, components.toDF(node_col, "component_id"), [node_col], "left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", node_col))


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(n_nodes)``, using union-find."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "component": roots}).filter(
            nodes != roots
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return not degrees.where("points = 1 AND links > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("component"))
    return add_component_id(edges, "component", min_neighbours).selectExpr(
        "node", "component_id AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    rewired = (
        lookup_join(edges, min_neighbours, ["node"])
        .where("component != lowest")
        .select("component", "lowest")
    )
    return min_neighbours.union(rewired).toDF("node", "component").distinct()
