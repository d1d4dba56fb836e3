"""Sample distinct SentencePiece segmentations and decode piece ids.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of them
without replacement (Kool et al., 2019). A* search finds the top k without enumerating the rest
(Maddison et al., 2014): its priority queue holds sets of paths, each keyed by its maximum perturbed
value, which can be sampled from the set's total probability alone.
"""

import heapq
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from math import exp, expm1, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from visitrisk.errors import InputError
from visitrisk.llm.piece_lattice import DRAW_RANGE, Lattice, vocabulary_of
from visitrisk.llm.tables import deduplicate_by_key
from visitrisk.llm.texts import make_list_array, map_text_batches, lengths_to_offsets
from visitrisk.llm.tokenizer import TokenizerFile
from visitrisk.session import ship_library

_RESULT_SCHEMA = (
    "doc_id bigint, sample int, n_tokens bigint, ids array<int>, log_prob double, "
    "perturbed double, log_inclusion double, round_trip boolean"
)
_NO_EDGES = np.zeros(0, np.int32)
# No two double-precision Gumbel samples differ by this much, so branches this far behind can be pruned.
_NOISE_SPAN = 42


@dataclass(frozen=True)
class SamplingSettings:
    """Segmentation sampling settings. A higher ``alpha`` favours likelier segmentations; 0 samples uniformly."""

    samples: int = 3
    alpha: float = 0.5
    seed: int = 46

    def __post_init__(self) -> None:
        if self.samples < 1 or self.alpha < 0 or self.seed < 0:
            raise InputError(f"Expected samples >= 1, alpha >= 0 and seed >= 0: {self}")


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Sample distinct segmentations of each full ``text``, one row per ``doc_id`` and zero-based ``sample``.

    Each row has the ``ids``, ``n_tokens``, the segmentation's ``log_prob``, and the ``perturbed`` value
    that orders the samples. ``log_inclusion`` is the segmentation's log inclusion probability, so
    ``exp(log_prob - log_inclusion)`` gives unbiased importance weights. ``round_trip`` indicates whether
    the ids decode to exactly the original text, which only the model's own normalisation can prevent.

    The noise depends only on the seed and ``doc_id``, so task retries are deterministic. A text with
    fewer segmentations than requested yields all of them, and a null or empty text yields one with no
    ids. Rows with a null id are dropped, duplicate ids are sampled once, and other columns are ignored.
    """
    model = TokenizerFile.read(documents.sparkSession, model_path)
    return map_text_batches(
        deduplicate_by_key(documents, "doc_id", "text"),
        partial(_sample_batch, model, sampling),
        _RESULT_SCHEMA,
    )


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array column of piece ids to text, returning null for a null array.

    Null and out-of-vocabulary ids decode as the model's unknown piece, and invalid UTF-8 as U+FFFD.
    """
    ship_library(spark)
    model = TokenizerFile.read(spark, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary_of(model).decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        )
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.string(), mask=is_null
        )

    return decode(ids)


class _Path(NamedTuple):
    edges: np.ndarray
    log_prob: float
    perturbed: float


@dataclass(frozen=True, order=True)
class _Branch:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``excluded``.

    ``cost`` is the negated maximum perturbed value of those paths.
    """

    cost: float
    prefix: np.ndarray = field(compare=False)
    excluded: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """A* search over the segmentations of one text.

    A branch's best child inherits its priority, so the search expands the best branch directly into a
    complete path. ``branch_off`` starts the expansion, and ``arrive`` enqueues the alternative branches.
    """

    def __init__(
        self, lattice: Lattice, start: int, end: int, rng: np.random.Generator
    ):
        self._lattice = lattice
        self._begin = start
        self._end = end
        self._random = rng
        max_perturbed = rng.gumbel()
        self._agenda = [_Branch(-max_perturbed, _NO_EDGES, ())] if start < end else []
        self._dive: tuple[_Branch, int, list[int]] | None = None
        self.paths = [] if start < end else [_Path(_NO_EDGES, 0.0, max_perturbed)]

    def draws(self) -> np.ndarray:
        return self._random.integers(
            DRAW_RANGE, size=self._end - self._begin, dtype=np.uint32
        )

    def branch_off(self) -> int:
        """Sample the first new edge of the next path and return the byte position to continue from."""
        self._dive, lattice = None, self._lattice
        if not self._agenda:
            return self._end
        branch = heapq.heappop(self._agenda)
        position = self._begin + int(lattice.length[branch.prefix].sum())
        candidate_edges = [
            edge for edge in lattice.edges_at(position) if edge not in branch.excluded
        ]
        edge = candidate_edges.pop(
            (
                lattice.log_prob[candidate_edges]
                + self._random.gumbel(size=len(candidate_edges))
            ).argmax()
        )
        self._dive = branch, edge, candidate_edges
        return position + int(lattice.length[edge])

    def arrive(self, sampled_edges: np.ndarray, k: int) -> None:
        """Complete the path with ``sampled_edges`` and enqueue the top ``k`` branches that diverge from it."""
        if self._dive is None:
            return
        (branch, edge, candidate_edges), lattice, suffix = (
            self._dive,
            self._lattice,
            sampled_edges[self._begin : self._end],
        )
        edges = np.concatenate([branch.prefix, [edge], suffix[suffix >= 0]])
        depth = len(branch.prefix)
        prefix_log_probs = np.concatenate([[0], lattice.log_prob[edges].cumsum()])
        self.paths.append(_Path(edges, prefix_log_probs[-1], -branch.cost))

        alternative_log_probs = lattice.log_others[edges[depth:]]
        alternative_log_probs[0] = np.logaddexp.reduce(
            lattice.log_prob[candidate_edges]
        )
        branch_log_probs = prefix_log_probs[depth:-1] + alternative_log_probs
        kth_largest = (
            np.partition(branch_log_probs, -k)[-k]
            if len(branch_log_probs) > k
            else -np.inf
        )
        steps = np.flatnonzero(branch_log_probs > kth_largest - _NOISE_SPAN)
        perturbed_values = branch_log_probs[steps] + self._random.gumbel(
            size=len(steps)
        )
        top_k = np.argsort(-perturbed_values)[:k]
        for step, value in zip(steps[top_k], perturbed_values[top_k]):
            excluded = (*(() if step else branch.excluded), edges[depth + step])
            # Truncate the Gumbel value so that every branch ranks below its parent path.
            cost = np.logaddexp(branch.cost, -value)
            heapq.heappush(self._agenda, _Branch(cost, edges[: depth + step], excluded))

    def log_inclusion(self, path: _Path) -> float:
        """Return the log-probability that the path's perturbed value exceeds that of the best unsampled path."""
        if not self._agenda:
            return 0.0
        margin = path.log_prob + self._agenda[0].cost
        return margin if margin < -40 else log(-expm1(-exp(min(margin, 40))))


def _sample_batch(
    model: TokenizerFile, sampling: SamplingSettings, batch: pa.RecordBatch
) -> dict:
    vocabulary = vocabulary_of(model)
    raw_texts = batch["text"].to_pylist()
    texts = vocabulary.normalise(raw_texts)
    lattice = Lattice(vocabulary, texts, sampling.alpha)
    searches = [
        _AStarSearch(
            lattice, start, end, np.random.default_rng([sampling.seed, doc_id % 2**64])
        )
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(texts.offsets.tolist())
        )
    ]
    for n_remaining in range(sampling.samples, 0, -1):
        start_positions = np.array([search.branch_off() for search in searches])
        sampled_edges = lattice.walk(
            start_positions, np.concatenate([search.draws() for search in searches])
        )
        for search in searches:
            search.arrive(sampled_edges, n_remaining)

    row_indices, sample_indices, paths = zip(
        *[
            (row, *indexed_path)
            for row, search in enumerate(searches)
            for indexed_path in enumerate(search.paths)
        ]
    )
    ids = lattice.piece[np.concatenate([path.edges for path in paths])]
    offsets = lengths_to_offsets([len(path.edges) for path in paths])
    return {
        "doc_id": batch["doc_id"].take(list(row_indices)),
        "sample": sample_indices,
        "n_tokens": np.diff(offsets),
        "ids": make_list_array(offsets, ids),
        "log_prob": [path.log_prob for path in paths],
        "perturbed": [path.perturbed for path in paths],
        "log_inclusion": [
            searches[row].log_inclusion(path) for row, path in zip(row_indices, paths)
        ],
        "round_trip": [
            text == raw_texts[row]
            for row, text in zip(row_indices, vocabulary.decode(ids, offsets))
        ],
    }
