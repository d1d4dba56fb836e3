"""SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from visitrisk.errors import InputError
from visitrisk.llm.texts import Texts, lengths_to_offsets
from visitrisk.llm.tokenizer import TokenizerFile

# Edges are sampled with integers below this bound, so rounding never depends on other texts in the batch.
DRAW_RANGE = 2**32

# SentencePiece's whitespace marker, and the text that an unknown piece decodes to.
_BLANK, _UNKNOWN = "▁", " ⁇ "


class Vocabulary:
    """A byte-level trie of a model's pieces, each with a log-probability.

    Unigram models store log-probabilities. BPE models store only ranks, which are converted using Zipf's law.
    """

    def __init__(self, file: TokenizerFile):
        if file.library != "sentencepiece":
            raise InputError("Expected a SentencePiece .model file")
        self._model = model = SentencePieceProcessor(model_proto=file.content)
        piece_ids = range(model.get_piece_size())
        surfaces = [self._surface(piece_id) for piece_id in piece_ids]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, scores.round()):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        self.scores = np.full(len(piece_ids), scores.min())
        self.scores[normal_ids] = scores

        prefix_to_state = {b"": 0}
        for piece_id in normal_ids:
            for length in range(1, len(surfaces[piece_id]) + 1):
                prefix_to_state.setdefault(
                    surfaces[piece_id][:length], len(prefix_to_state)
                )
        self.children = np.zeros(
            (len(prefix_to_state), 256), np.min_scalar_type(len(prefix_to_state))
        )
        self.joins = np.zeros((256, 256), bool)
        for prefix, state in prefix_to_state.items():
            if prefix:
                self.children[prefix_to_state[prefix[:-1]], prefix[-1]] = state
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.piece_at = np.full(len(prefix_to_state), -1, np.int32)
        self.piece_at[
            [prefix_to_state[surfaces[piece_id]] for piece_id in normal_ids]
        ] = normal_ids

        # If no piece matches, use byte fallback. Without byte pieces, the whole character maps to unknown.
        self.fallback = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        utf8_lengths = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
        )
        self.fallback_bytes = np.where(self.fallback == model.unk_id(), utf8_lengths, 1)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_blank = b" " if model.normalize("a").startswith(_BLANK) else b""

    def normalise(self, texts: list[bytes]) -> Texts:
        """Apply the model's normalisation rules to the texts."""
        normalised = (
            self._model.normalize(text.decode(errors="replace")) for text in texts
        )
        return Texts.of(
            pa.array(
                [text.replace(_BLANK, " ").encode() for text in normalised], pa.binary()
            )
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode concatenated id sequences delimited by ``offsets``; out-of-vocabulary ids decode as unknown."""
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self._model.unk_id())
        pieces = Texts.of(self._surfaces.take(ids))
        texts = Texts(pieces.data, pieces.offsets[offsets]).to_arrow().to_pylist()
        return [text.removeprefix(self._added_blank) for text in texts]

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id):
            return b""
        return (
            _UNKNOWN if self._model.is_unknown(piece_id) else piece.replace(_BLANK, " ")
        ).encode()


@lru_cache(maxsize=1)
def vocabulary_of(file: TokenizerFile) -> Vocabulary:
    """Return the model's vocabulary, cached so that it is built once per Python worker."""
    return Vocabulary(file)


class Lattice:
    """A segmentation lattice with an edge, and its conditional probability, for every piece match in the texts.

    A segmentation's probability is proportional to ``exp(alpha * sum(scores))``. The texts are split
    into spans, mostly words, that no piece crosses; identical spans share their edges.

    Attributes:
        piece, length: Piece id and byte length of each edge.
        log_prob: Log-probability of taking the edge, given that the path reaches its start node.
        log_others: Log-probability of taking any other edge from that node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Texts, alpha: float):
        is_boundary = (
            ~vocabulary.joins[np.roll(texts.data, 1), texts.data]
            & texts.is_character_start()
        )
        spans = texts.cut(is_boundary)
        unique_spans, inverse_idx = spans.distinct()
        unique_spans = Texts.of(unique_spans)
        self._bounds = spans.offsets
        self._node_shift = unique_spans.offsets[inverse_idx] - self._bounds[:-1]
        self._stretch_counts = np.diff(np.searchsorted(self._bounds, texts.offsets))

        remaining_bytes = np.repeat(
            unique_spans.offsets[1:], np.diff(unique_spans.offsets)
        ) - np.arange(len(unique_spans.data))
        source_nodes, self.length, self.piece = _build_edges(
            vocabulary, unique_spans.data, remaining_bytes
        )
        self._first_edge = lengths_to_offsets(
            np.bincount(source_nodes, minlength=len(remaining_bytes))
        )
        self.log_prob = _compute_edge_log_probs(
            source_nodes,
            self.length,
            alpha * vocabulary.scores[self.piece],
            remaining_bytes,
        )
        with np.errstate(divide="ignore"):
            self.log_others = np.log(-np.expm1(self.log_prob))
        cumulative_weights = lengths_to_offsets(
            (np.exp(self.log_prob) * DRAW_RANGE).astype(np.int64)
        )
        self._draw_limit = (
            cumulative_weights[1:] - cumulative_weights[self._first_edge[source_nodes]]
        )
        self._draw_limit[self._first_edge[1:] - 1] = DRAW_RANGE

    def edges_at(self, position: int) -> range:
        """Return the edges that start at the given byte position in the texts."""
        node = (
            position
            + self._node_shift[self._bounds.searchsorted(position, side="right") - 1]
        )
        return range(self._first_edge[node], self._first_edge[node + 1])

    def walk(self, start_positions: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample a path from each text's byte offset in ``start_positions`` to its end, vectorised over spans.

        ``draws`` holds one random number per byte. Returns the edge sampled at each byte, or -1 if none.
        """
        sampled_edges = np.full(len(draws), -1, np.int32)
        position = np.maximum(
            self._bounds[:-1], np.repeat(start_positions, self._stretch_counts)
        )
        end, shift = self._bounds[1:], self._node_shift
        while len(active := np.flatnonzero(position < end)):
            position = position[active]
            end = end[active]
            shift = shift[active]
            edge = self._first_edge[position + shift]
            draw = draws[position]
            pending = np.flatnonzero(self._draw_limit[edge] <= draw)
            while len(pending):
                edge[pending] += 1
                pending = pending[self._draw_limit[edge[pending]] <= draw[pending]]
            sampled_edges[position] = edge
            position = position + self.length[edge]
        return sampled_edges


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return edge starts, lengths and piece ids, sorted by start, then longest first. Every byte starts an edge."""
    edge_batches = []
    start = np.arange(len(data), dtype=np.int32)
    state = np.zeros(len(data), np.int32)
    has_edge = np.zeros(len(data), bool)
    for length in count(1):
        state = vocabulary.children[state, data[start + (length - 1)]]
        piece_ids = vocabulary.piece_at[state]
        matched = np.flatnonzero(piece_ids >= 0)
        edge_batches.append(
            (start[matched], np.full(len(matched), length), piece_ids[matched])
        )
        has_edge[start[matched]] = True
        active = np.flatnonzero((state > 0) & (remaining_bytes[start] > length))
        if not len(active):
            break
        start, state = start[active], state[active]
    unmatched = np.flatnonzero(~has_edge)
    fallback_lengths = np.minimum(
        vocabulary.fallback_bytes[data[unmatched]], remaining_bytes[unmatched]
    )
    edge_batches.append(
        (unmatched, fallback_lengths, vocabulary.fallback[data[unmatched]])
    )
    columns = [
        np.concatenate(parts, dtype=np.int32) for parts in zip(*reversed(edge_batches))
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _compute_edge_log_probs(
    source_nodes: np.ndarray,
    lengths: np.ndarray,
    log_weights: np.ndarray,
    remaining_bytes: np.ndarray,
) -> np.ndarray:
    """Compute edge log-probabilities with the backward algorithm, batching nodes by distance to the span end."""
    distances = remaining_bytes.astype(
        np.min_scalar_type(remaining_bytes.max(initial=0))
    )[source_nodes]
    target_nodes = np.where(
        lengths < distances, source_nodes + lengths, len(remaining_bytes)
    )
    order = np.argsort(distances, kind="stable")
    log_beta = np.zeros(len(remaining_bytes) + 1)
    for start, end in pairwise(lengths_to_offsets(np.bincount(distances)[1:]).tolist()):
        edges = order[start:end]
        nodes = source_nodes[edges]
        group_starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        log_beta[nodes[group_starts]] = np.logaddexp.reduceat(
            log_weights[edges] + log_beta[target_nodes[edges]], group_starts
        )
    return np.minimum(log_weights + log_beta[target_nodes] - log_beta[source_nodes], 0)
