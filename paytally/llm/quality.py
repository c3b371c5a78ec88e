"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and expectation-maximisation over the votes
estimates each function's accuracy. The resulting soft labels train a linear scorer on hashed words
and word shapes, which generalises to texts on which the labelling functions abstain.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from paytally.llm.chunks import Columns, to_list_array, map_chunks, lengths_to_offsets
from paytally.llm.corpus import sample_ids, select_texts
from paytally.llm.optimize import minimize, sigmoid
from paytally.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    SYMBOLS,
    LabellingFunction,
    LabelModel,
    build_label_matrix,
)
from paytally.llm.words import WHITESPACE_TABLE, Words, hash_spans, mix64

NUM_FEATURES = 1 << 12
_L2_PENALTY = 0.01

# A word shape has one marker per run of uppercase letters, other letters, digits or symbols.
_CHAR_CLASSES = {
    "A": string.ascii_uppercase.encode(),
    "a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "0": string.digits.encode(),
    "#": SYMBOLS,
}
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    "".join(marker * len(chars) for marker, chars in _CHAR_CLASSES.items()).encode(),
)


@dataclass(frozen=True)
class QualityModel:
    """A label model, with the ``weights`` and ``bias`` of the scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_functions: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
        max_documents: int = 4000,
    ) -> "QualityModel":
        """Fit the label model on all rows, then train the scorer on a sample of its soft labels.

        Only the vote pattern counts and the featurised training sample are collected to the
        driver. Rows with a null id contribute votes but are never sampled.

        Args:
            max_documents: Maximum number of training examples for the scorer.
        """
        corpus = select_texts(docs)

        def compute_votes(chunk: pa.RecordBatch) -> Columns:
            votes = build_label_matrix(chunk["text"], labelling_functions)
            return {
                "votes": to_list_array(
                    np.arange(len(chunk) + 1) * len(labelling_functions), votes.ravel()
                )
            }

        doc_votes = map_chunks(
            corpus.select("text"), compute_votes, "votes array<tinyint>"
        )
        pattern_counts = doc_votes.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labelling_functions))
        )
        label_model = LabelModel.fit(patterns, pattern_counts["count"].to_numpy())

        def build_examples(chunk: pa.RecordBatch) -> Columns:
            soft_labels = label_model.posterior(
                build_label_matrix(chunk["text"], labelling_functions)
            )
            return {
                "good": soft_labels,
                **_compute_feature_frequencies(
                    Words.of(chunk["text"], WHITESPACE_TABLE)
                ),
            }

        sampled_ids = broadcast(sample_ids(corpus.select("doc_id"), max_documents))
        sample = corpus.join(sampled_ids, "doc_id", "left_semi")
        training_docs = sample.groupBy("doc_id").agg(F.max("text").alias("text"))
        schema = "good double, features array<smallint>, shares array<float>"
        return cls(
            label_model,
            *_fit_scorer(map_chunks(training_docs, build_examples, schema).toArrow())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a full-text ``score`` from 0 (low quality) to 1, without a shuffle.

        Returns one row per input row, including duplicates and rows with a null id. Texts with no
        words, including nulls, score 0.
        """
        return map_chunks(
            select_texts(docs), self._score, "doc_id bigint, score double"
        )

    def _score(self, chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"], WHITESPACE_TABLE)
        weight_sums = words.totals(
            sum(self.weights[feature_ids] for feature_ids in _extract_features(words))
        )
        scores = sigmoid(self.bias + weight_sums / np.maximum(words.counts, 1))
        return {"doc_id": chunk["doc_id"], "score": scores * (words.counts > 0)}


def _extract_features(words: Words) -> list[np.ndarray]:
    """Hash three features per word: its text, its shape, and which of the previous two it repeats."""
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8
    )
    runs = char_classes[char_classes != np.roll(char_classes, 1)]
    boundaries = np.flatnonzero(np.diff(runs != ord(" "), prepend=False))
    shape_hashes = hash_spans(runs, boundaries[::2], boundaries[1::2])
    repeats = [
        (words.hashes == np.roll(words.hashes, lag)) & (words.positions >= lag)
        for lag in (1, 2)
    ]
    hashes = [
        words.hashes,
        mix64(shape_hashes),
        mix64((repeats[0] + 2 * repeats[1]).astype(np.uint64)),
    ]
    return [(values % np.uint64(NUM_FEATURES)).view(np.int64) for values in hashes]


def _compute_feature_frequencies(words: Words) -> Columns:
    """Return each document's distinct features and their counts, normalised by its word count."""
    keys = np.concatenate(
        [words.owners * NUM_FEATURES + ids for ids in _extract_features(words)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices, feature_ids = np.divmod(keys, NUM_FEATURES)
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(words.counts)))
    return {
        "features": to_list_array(offsets, feature_ids.astype(np.int16)),
        "shares": to_list_array(
            offsets, (counts / words.counts[doc_indices]).astype(np.float32)
        ),
    }


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and bias."""
    soft_labels = examples["good"].to_numpy()
    feature_lists = examples["features"].combine_chunks()
    doc_indices = feature_lists.value_parent_indices().to_numpy()
    feature_ids = feature_lists.flatten().to_numpy()
    frequencies = examples["shares"].combine_chunks().flatten().to_numpy()

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + np.bincount(
            doc_indices, params[feature_ids] * frequencies, len(soft_labels)
        )
        loss = (np.logaddexp(0, logits) - soft_labels * logits).sum()
        errors = sigmoid(logits) - soft_labels
        weight_gradient = np.bincount(
            feature_ids, errors[doc_indices] * frequencies, NUM_FEATURES
        )
        return loss, np.append(weight_gradient, errors.sum())

    params = minimize(compute_loss_and_gradient, NUM_FEATURES + 1, _L2_PENALTY)
    return params[:-1], params[-1]
