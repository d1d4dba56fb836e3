"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from visitrisk.errors import InputError
from visitrisk.llm.crf import ChainModel
from visitrisk.llm.line_features import FEATURES, Lines, add_neighbour_features
from visitrisk.llm.tables import deduplicate_by_key, workspace
from visitrisk.llm.texts import (
    Texts,
    make_list_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from visitrisk.sources.files import SharedPath
from visitrisk.sources.literals import create_literal_df

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_LINES = 100_000

# Prior log-odds that a line is good, and the strength of regularisation towards that prior.
_PRIOR_LOG_ODDS, _PENALTY = 3.0, 0.05
_DOCUMENTS_PER_CHAIN = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted linear-chain CRF over the features of each line and its two neighbours."""

    model: ChainModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_lines: int = MAX_TRAINING_LINES,
    ) -> "QualityClassifier":
        """Train on the documents whose ``quality`` in ``labels`` is 0 or 1.

        Training uses a random sample of at most ``max_documents`` whole documents with at most
        ``max_lines`` lines in total; only these lines' features are collected to the driver. Lines inherit
        their document's label. Each chain concatenates several documents so that the CRF also sees
        transitions between labels. Without valid labels, all lines are classified as good.
        """
        sample = _sample_training_data(documents, labels, max_documents, max_lines)
        line_counts = sample["lines"].to_numpy()
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        chain_offsets = np.append(
            lengths_to_offsets(line_counts)[:-1:_DOCUMENTS_PER_CHAIN], len(features)
        )
        inputs = add_neighbour_features(features, chain_offsets)
        prior = np.append(_PRIOR_LOG_ODDS, np.zeros(inputs.shape[1] - 1))
        return cls(
            ChainModel.fit(
                inputs,
                np.repeat(sample["quality"].to_numpy(), line_counts),
                chain_offsets,
                prior,
                _PENALTY,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        saved = SharedPath(spark, path).read_record()
        if saved.get("features") != list(FEATURES):
            raise InputError(
                f"There is no classifier for the present line features at {path}"
            )
        return cls(
            ChainModel(np.array(saved["weights"]), np.array(saved["transitions"]))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        weights = self.model.weights.tolist()
        transitions = self.model.transitions.tolist()
        SharedPath(spark, path).write_json(
            {"features": FEATURES, "weights": weights, "transitions": transitions}
        )

    def score(self, documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Return ``line_scores`` for each document's ``text``, and their length-weighted mean as ``score``.

        A line's score is its marginal probability of being good; blank lines are not scored. A null
        or blank text scores 0. Rows are deduplicated by ``doc_id`` and null ids are dropped. Other
        columns are passed through only if listed in ``carried``. Scoring requires no shuffle.
        """
        texts = deduplicate_by_key(
            documents, "doc_id", *dict.fromkeys(["text", *carried])
        )
        schema = "doc_id bigint, score double, line_scores array<float>"
        return map_text_batches(texts, partial(_score, self.model), schema, carried)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    spark = documents.sparkSession
    texts = deduplicate_by_key(documents, "doc_id", "text")
    valid_labels = deduplicate_by_key(labels, "doc_id", "quality").where(
        "quality IN (0, 1)"
    )
    hash_order = [xxhash64("doc_id"), col("doc_id")]
    with workspace(spark) as materialize:
        sampled_labels = materialize(
            valid_labels.join(texts, "doc_id", "left_semi")
            .orderBy(*hash_order)
            .limit(max_documents)
        )
        schema = "doc_id bigint, quality int, lines bigint, features array<float>"
        features = materialize(
            map_text_batches(
                texts.join(broadcast(sampled_labels), "doc_id"),
                _extract_features,
                schema,
            )
        )

        selected, line_budget = [], max_lines
        for _, doc_id, n_lines in sorted(
            features.select(*hash_order, "lines").collect()
        ):
            if 0 < n_lines <= line_budget:
                selected.append((doc_id, len(selected)))
                line_budget -= n_lines
        sample_order = create_literal_df(spark, selected, "doc_id bigint, place int")
        return (
            features.join(broadcast(sample_order), "doc_id").toArrow().sort_by("place")
        )


def _extract_features(batch: pa.RecordBatch) -> dict:
    lines = Lines.of(Texts.of(batch["text"]))
    return {
        "doc_id": batch["doc_id"],
        "quality": batch["quality"],
        "lines": np.diff(lines.offsets),
        "features": make_list_array(
            lines.offsets * len(FEATURES), lines.features.ravel()
        ),
    }


def _score(model: ChainModel, batch: pa.RecordBatch) -> dict:
    lines = Lines.of(Texts.of(batch["text"]))
    line_scores = model.marginals(
        add_neighbour_features(lines.features, lines.offsets), lines.offsets
    )
    text_indices = offsets_to_segment_ids(lines.offsets)
    weighted_sum, total_chars = (
        np.bincount(text_indices, factor * lines.characters, len(batch))
        for factor in (line_scores, 1)
    )
    return {
        "doc_id": batch["doc_id"],
        "score": weighted_sum / np.maximum(total_chars, 1),
        "line_scores": make_list_array(lines.offsets, line_scores.astype(np.float32)),
    }
