"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from paytally.llm.chunks import Columns, map_chunks, concat_ranges
from paytally.llm.corpus import sample_ids, select_texts
from paytally.llm.crf import ChainCrf
from paytally.llm.optimize import dot, minimize, sigmoid
from paytally.llm.toxic_tokens import (
    NUM_FEATURES,
    FEATURES_PER_TOKEN,
    Tokens,
    find_cues,
    build_labelled_passages,
)
from paytally.operators.frames import union_by_name
from paytally.session import materialize_as_table

_SCORED_SCHEMA = (
    "doc_id bigint, score double, toxic_tokens double, "
    "spans array<struct<start: bigint, end: bigint>>"
)
_SCORER_FEATURES = ("worst_stretch", "density", "peak")
_WINDOW_TOKENS = 200
_TAGGER_PENALTY = 0.1
_SCORER_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and a logistic regression that scores documents from its output."""

    tagger: ChainCrf
    scorer: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 3000,
        max_passages: int = 12_000,
    ) -> "ToxicityModel":
        """Train on the documents labelled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Rows with a null id or label are ignored. Conflicting labels resolve to toxic, and duplicate
        documents to the text that sorts last. Without examples of both classes the tagger cannot
        discriminate between tokens, and without toxic examples every score is below 0.5.

        Args:
            max_documents: Maximum number of training documents per class.
            max_passages: Maximum number of labelled passages used to fit the tagger.
        """
        valid_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
            .where("toxic IS NOT NULL")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        valid_labels = materialize_as_table(valid_labels)
        sampled_labels = union_by_name(
            sample_ids(valid_labels.where(condition), max_documents)
            for condition in ("toxic", "!toxic")
        )
        examples = materialize_as_table(
            select_texts(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        tagger = _fit_tagger(
            build_labelled_passages(examples, find_cues(examples)), max_passages
        )
        label_counts = dict(valid_labels.groupBy("toxic").count().collect())
        return cls(tagger, _fit_scorer(examples, tagger, label_counts))

    def score(self, docs: DataFrame) -> DataFrame:
        """Tag every token and score each document, without a shuffle.

        Every row is scored, including duplicates and rows with a null id. A null or empty text
        scores like any text without toxic tokens.

        Returns:
            ``doc_id``, a ``score`` from 0 to 1, the expected number of ``toxic_tokens``, and the
            ``spans`` of tokens with a toxic probability above 0.5, as code point offsets (end
            exclusive).
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_chunks(
            select_texts(docs),
            lambda chunk: broadcast_model.value._score(chunk),
            _SCORED_SCHEMA,
        )

    def _score(self, chunk: pa.RecordBatch) -> Columns:
        tokens, marginals = _tag_tokens(chunk, self.tagger)
        features = np.column_stack(
            [*_compute_scorer_features(tokens, marginals).values(), np.ones(len(chunk))]
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": sigmoid(features @ self.scorer),
            "toxic_tokens": tokens.words.totals(marginals),
            "spans": _extract_spans(tokens, marginals > 0.5),
        }


def _fit_tagger(passages: DataFrame, max_passages: int) -> ChainCrf:
    sample = passages.orderBy("lot").limit(max_passages).toArrow()
    features = sample["features"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    lengths = tags.value_lengths().to_numpy()
    return ChainCrf.fit(
        features.flatten().to_numpy().reshape(-1, FEATURES_PER_TOKEN),
        tags.flatten().to_numpy(),
        follows=concat_ranges(np.zeros_like(lengths), lengths) > 0,
        size=NUM_FEATURES,
        penalty=_TAGGER_PENALTY,
    )


def _fit_scorer(
    examples: DataFrame, tagger: ChainCrf, label_counts: dict[bool, int]
) -> np.ndarray:
    """Fit a logistic regression, weighting each example by its class's inverse sampling rate."""
    broadcast_tagger = examples.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        return {
            "toxic": chunk["toxic"],
            **_compute_scorer_features(*_tag_tokens(chunk, broadcast_tagger.value)),
        }

    schema = ", ".join(
        ["toxic boolean", *[f"{name} double" for name in _SCORER_FEATURES]]
    )
    table = map_chunks(examples, extract_features, schema).toArrow()
    labels = table["toxic"].to_numpy().astype(int)
    sample_weights = (
        np.array([label_counts[label] for label in labels])
        / np.bincount(labels)[labels]
    )
    # Add a synthetic clean example with all-zero features to determine the score when data is scarce.
    labels, sample_weights = np.append(labels, 0), np.append(sample_weights, 1)
    features = [np.append(table[name].to_numpy(), 0) for name in _SCORER_FEATURES]
    features = np.column_stack([*features, np.ones(len(labels))])

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ coefficients
        value = dot(sample_weights, np.logaddexp(0, margins) - labels * margins)
        return value, (sample_weights * (sigmoid(margins) - labels)) @ features

    return minimize(loss, features.shape[1], _SCORER_PENALTY)


def _tag_tokens(chunk: pa.RecordBatch, tagger: ChainCrf) -> tuple[Tokens, np.ndarray]:
    tokens = Tokens.of(chunk["text"])
    scores = tagger.scores(tokens.features())[tokens.numbers]
    return tokens, tagger.marginals(scores, tokens.follows())


def _compute_scorer_features(
    tokens: Tokens, marginals: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's maximum sliding-window toxicity, overall density and peak marginal.

    None of these features scales with text length, so the tagger's occasional false positives do
    not accumulate in a long, clean text.
    """
    words = tokens.words
    squared_marginals = marginals**2
    prefix_sums = np.append(0, np.cumsum(squared_marginals))
    window_ends = np.arange(len(words)) + np.minimum(words.remaining, _WINDOW_TOKENS)
    return {
        "worst_stretch": np.log1p(
            words.maxima(prefix_sums[window_ends] - prefix_sums[:-1])
        ),
        "density": np.log1p(
            100 * words.totals(squared_marginals) / (words.counts + 50)
        ),
        "peak": words.maxima(marginals),
    }


def _extract_spans(tokens: Tokens, is_toxic: np.ndarray) -> pa.ListArray:
    words = tokens.words
    first, last = words.runs(is_toxic)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_code_points(words.text_starts[words.owners[first]])
    return words.spans(
        first,
        to_code_points(words.starts[first]) - text_starts,
        to_code_points(words.ends[last]) - text_starts,
    )
