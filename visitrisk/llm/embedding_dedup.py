"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index.

Each vector is assigned to its nearest cell and probes as many of its nearest cells as the target recall
requires. Vectors assigned to a cell (the ``resident`` columns) are compared exactly with those probing it
(the ``visitor`` columns), so there are no false positives. Tasks return edge counts and a spanning forest
instead of all matching pairs. Cells are processed in several passes, so disk usage does not grow with
the number of probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from visitrisk.errors import InputError
from visitrisk.llm.components import (
    connected_components,
    find_local_roots,
    add_component_id,
)
from visitrisk.llm.multi_index import MultiIndex, l2_normalise
from visitrisk.llm.tables import (
    Materializer,
    keep,
    deduplicate_by_key,
    hint_shuffle_hash,
    workspace,
)
from visitrisk.llm.texts import make_list_array
from visitrisk.operators.joins import lookup_join
from visitrisk.session import ship_library

_MIN_CENTROIDS = 4
_PROBE_BLOCKS_PER_TILE = 4
_ROWS_PER_BATCH = 256
_CELL_KEYS = ("width", "cell")
_TILE_KEYS = (*_CELL_KEYS, "resident_block", "visitor_block")


@dataclass(frozen=True)
class IndexSettings:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Attributes:
        threshold: minimum cosine similarity for two vectors to match.
        target_recall: fraction of matching pairs to find, even among those exactly at the threshold.
        cell_rows: target mean number of vectors per cell, which determines the codebook size.
        sample_rows: maximum number of vectors used to fit the codebooks.
        query_rows: maximum number of query vectors searched by brute force to measure recall.
        block_rows: approximate number of a cell's assigned vectors per task; larger cells are split.
        copies_per_pass: approximate number of copies of the vectors shuffled per pass; does not affect the result.
    """

    threshold: float = 0.9
    target_recall: float = 0.95
    cell_rows: int = 2048
    sample_rows: int = 16_384
    query_rows: int = 1024
    block_rows: int = 4096
    copies_per_pass: int = 2
    seed: int = 46

    def __post_init__(self) -> None:
        sizes = (
            self.cell_rows,
            self.sample_rows,
            self.query_rows,
            self.block_rows,
            self.copies_per_pass,
        )
        if (
            not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1)
            or min(sizes) < 1
        ):
            raise InputError(
                f"Expected threshold and recall above 0 and up to 1, and sizes from 1: {self}"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest reachable id) and a ``kept`` flag per ``vec_id``.

    ``measured_recall`` is the fraction of the query vectors' true matches that the index finds, or null
    if they have none. An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite
    value, matches nothing. Vectors of different dimensions never match; identical valid vectors always do.
    Rows with a null id are dropped, repeated ids are deduplicated, and other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    deduped = deduplicate_by_key(embeddings, "vec_id", "embedding").withColumn(
        "vec_id", col("vec_id").cast("long")
    )
    is_valid = _is_valid_vector(col("embedding"))
    hashed = deduped.where(is_valid).withColumn(
        "digest", _hash_vector(col("embedding"))
    )
    with workspace(embeddings.sparkSession) as materialize:
        with workspace(embeddings.sparkSession) as materialize_temp:
            by_vector = hashed.groupBy("digest", "embedding")
            vectors = materialize_temp(
                by_vector.agg(
                    F.min("vec_id").alias("first"), count("*").alias("copies")
                )
            )
            indexed, recall = _build_index(vectors, settings, materialize)
        matches = _compare_within_cells(indexed.drop("digest"), settings, materialize)
        components = connected_components(
            matches.where("first != root").select("first", "root"), materialize
        )

        degrees = matches.groupBy("first").agg(F.sum("links").alias("links"))
        labelled = add_component_id(
            indexed.join(hint_shuffle_hash(degrees), "first", "left"),
            "first",
            components,
        )
        valid_results = lookup_join(hashed, labelled, ["digest"]).selectExpr(
            "vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        results = valid_results.union(
            deduped.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        )
        is_canonical = col("vec_id") == col("component_id")
        return keep(
            results.withColumns(
                {"kept": is_canonical, "measured_recall": lit(recall).cast("double")}
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash, used as the join key between a vector's results and its exact duplicates."""
    return struct(
        xxhash64(lit(0), vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )


def _build_index(
    vectors: DataFrame, settings: IndexSettings, materialize: Materializer
) -> tuple[DataFrame, float | None]:
    """Return the vectors with the ``cells`` they probe (assigned cell first), and the measured recall.

    The probe count increases until the target recall is met, first on synthetic neighbours exactly at
    the threshold (the worst case) and then on the true neighbours of the query vectors.
    """
    modal_dim = (
        vectors.groupBy(size("embedding").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if modal_dim is None:
        return materialize(vectors.withColumn("cells", array(lit(0)))), None
    hash_ordered = vectors.where(size("embedding") == modal_dim.width).orderBy(
        xxhash64("first"), "first"
    )
    sample = _to_unit_vectors(
        hash_ordered.limit(settings.sample_rows).toArrow()["embedding"]
    )
    rng = np.random.default_rng(settings.seed)
    index = MultiIndex.fit(
        sample,
        max(_MIN_CENTROIDS, ceil(sqrt(modal_dim["count"] / settings.cell_rows))),
        rng,
    )

    queries = sample[: settings.query_rows]
    anchors = rng.choice(sample, 4 * settings.query_rows)
    neighbours = _rotate_randomly(anchors, settings.threshold, rng)
    n_probes = index.cells if settings.target_recall == 1 else 1
    while True:
        cells_a = index.nearest_cells(anchors, n_probes)
        cells_b = index.nearest_cells(neighbours, n_probes)
        if ((cells_a == cells_b[:, :1]) | (cells_b == cells_a[:, :1])).any(
            axis=1
        ).mean() >= settings.target_recall:
            schema = f"{vectors.schema.toDDL()}, cells array<int>"
            indexed = materialize(
                vectors.mapInArrow(partial(_assign_cells, index, n_probes), schema)
            )
            recall = _measure_recall(
                indexed,
                queries,
                index.nearest_cells(queries, n_probes),
                settings.threshold,
            )
            if recall is None or recall >= settings.target_recall:
                return indexed, recall
        n_probes = min(index.cells, ceil(n_probes * 1.25))


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * unit_vectors + sqrt(1 - cosine**2) * orthogonal


def _assign_cells(
    index: MultiIndex, visits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            cells = index.nearest_cells(_to_unit_vectors(rows["embedding"]), visits)
            yield rows.append_column(
                "cells",
                make_list_array(np.arange(len(rows) + 1) * visits, cells.ravel()),
            )


def _measure_recall(
    indexed: DataFrame, queries: np.ndarray, query_cells: np.ndarray, threshold: float
) -> float | None:
    """Measure the index's recall on the queries against a batched brute-force search of all vectors."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true = n_found = 0
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                is_match = _to_unit_vectors(rows["embedding"]) @ queries.T >= threshold
                cells = _to_matrix(rows["cells"])
                n_true += is_match.sum()
                n_found += (
                    is_match
                    & (
                        _visit(cells, query_cells[:, 0])
                        | _visit(query_cells, cells[:, 0]).T
                    )
                ).sum()
        yield pa.record_batch({"links": [int(n_true)], "found": [int(n_found)]})

    same_dim = indexed.where(size("embedding") == queries.shape[1])
    totals = (
        same_dim.mapInArrow(count_matches, "links bigint, found bigint")
        .agg(F.sum("links"), F.sum("found"))
        .first()
    )
    # Exclude each query's self-match.
    n_true, n_found = (total - len(queries) for total in totals)
    return n_found / n_true if n_true > 0 else None


def _compare_within_cells(
    indexed: DataFrame, settings: IndexSettings, materialize: Materializer
) -> DataFrame:
    """Partition the cells into tiles and compare vectors within each, spreading the tiles evenly across passes."""
    probes = indexed.select(
        "*", size("embedding").alias("width"), posexplode("cells").alias("step", "cell")
    )
    sizes = probes.groupBy(*_CELL_KEYS).agg(
        expr("count_if(step = 0) AS residents"), count("*").alias("visitors")
    )
    block_counts = {
        "resident_blocks": F.ceil(col("residents") / settings.block_rows),
        "visitor_blocks": F.ceil(
            col("visitors") / (_PROBE_BLOCKS_PER_TILE * settings.block_rows)
        ),
    }
    # Materialize so Spark knows this table's size and can broadcast it when small, without shuffling the vectors.
    blocks = materialize(sizes.where("residents > 0").withColumns(block_counts))
    tiled_probes = _partition_into_tiles(lookup_join(probes, blocks, _CELL_KEYS))
    tiles = tiled_probes.select(
        *_TILE_KEYS, *indexed.columns, "is_resident", "is_visitor"
    )

    shuffle_rows_sql = "visitors * resident_blocks + residents * (visitor_blocks - 1)"
    (replication_factor,) = blocks.selectExpr(
        f"coalesce(sum({shuffle_rows_sql}) / sum(residents), 1)"
    ).first()
    n_passes = ceil(replication_factor / settings.copies_per_pass)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, settings.threshold)

    def run_pass(pass_index: int) -> DataFrame:
        subset = tiles.where(pmod(xxhash64(*_TILE_KEYS), lit(n_passes)) == pass_index)
        return materialize(
            subset.groupBy(*_TILE_KEYS).applyInArrow(
                find_edges, "first bigint, links bigint, root bigint"
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _partition_into_tiles(visits: DataFrame) -> DataFrame:
    """Hash-partition each cell's assigned and probing vectors into blocks; a tile pairs one block of each.

    A vector also probes its assigned cell, and is emitted only once for the tile where it has both roles.
    """

    def get_block_id(role: str) -> Column:
        return pmod(xxhash64("first"), col(f"{role}_blocks"))

    def list_block_ids(role: str) -> Column:
        return sequence(lit(0), col(f"{role}_blocks") - 1)

    is_assigned = col("is_resident")
    probe_blocks = when(is_assigned, list_block_ids("visitor")).otherwise(
        array(get_block_id("visitor"))
    )
    return (
        visits.withColumn("resident_block", explode(list_block_ids("resident")))
        .withColumn(
            "is_resident",
            (col("step") == 0) & (col("resident_block") == get_block_id("resident")),
        )
        .withColumn("visitor_block", explode(probe_blocks))
        .withColumn("is_visitor", col("visitor_block") == get_block_id("visitor"))
        .withColumn(
            "cells", when(is_assigned, col("cells")).otherwise(F.slice("cells", 1, 1))
        )
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector in a tile with its edge count and the root of its local component."""
    tile = tile.sort_by([("is_resident", "descending"), ("is_visitor", "ascending")])
    n_assigned, n_probing = (
        pc.sum(tile[flag]).as_py() for flag in ("is_resident", "is_visitor")
    )
    ids = tile["first"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_unit_vectors(tile["embedding"])
    assigned_cells = pc.list_element(tile["cells"], 0).to_numpy()
    probed_cells = _to_matrix(tile["cells"][:n_assigned])
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(len(tile) - n_probing, len(tile), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        is_match = vectors[:n_assigned] @ vectors[batch].T >= threshold
        # Vectors that probe each other's cells are compared twice; count only the probe from the smaller id.
        is_match &= (ids[batch] < ids[:n_assigned, None]) | ~_visit(
            probed_cells, assigned_cells[batch]
        )
        assigned_idx, probe_idx = np.nonzero(is_match)
        np.add.at(degrees, assigned_idx, copies[start + probe_idx])
        np.add.at(degrees, start + probe_idx, copies[assigned_idx])
        roots = find_local_roots(
            len(tile), roots[assigned_idx], roots[start + probe_idx]
        )[roots]
    return pa.table({"first": ids, "links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def _visit(probed_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Return a mask whose entry ``[i, j]`` is true if ``probed_cells[i]`` contains ``target_cells[j]``."""
    unique_cells, inverse = np.unique(target_cells, return_inverse=True)
    positions = np.searchsorted(unique_cells, probed_cells).clip(
        max=len(unique_cells) - 1
    )
    row, column = np.nonzero(unique_cells[positions] == probed_cells)
    mask = np.zeros((len(probed_cells), len(unique_cells)), bool)
    mask[row, positions[row, column]] = True
    return mask[:, inverse]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(1, len(list_array)))


def _to_unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise(_to_matrix(list_array))
