"""Heuristic labelling functions for text quality and a label model to estimate their accuracy."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paytally.llm.optimize import sigmoid
from paytally.llm.words import WHITESPACE_TABLE, Words

BAD, ABSTAIN, GOOD = range(3)
SYMBOLS = rb"!#$%&*+<=>@[\]^_`{|}~"

# Count repetition in fixed-size word windows so the metrics do not grow with text length.
_WINDOW_WORDS = 128


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes GOOD for a metric within ``good`` and BAD for one outside ``tolerable``."""

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    least_words: int = 10

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        is_good = (self.good[0] <= values) & (values <= self.good[1])
        is_bad = (values < self.tolerable[0]) | (self.tolerable[1] < values)
        too_short = metrics["words"] < self.least_words
        return np.select([too_short, is_good, is_bad], [ABSTAIN, GOOD, BAD], ABSTAIN)


# Heuristics for prose in an alphabetic script. Each kind of low-quality text fails several of them.
LABELLING_FUNCTIONS = (
    LabellingFunction("letter_share", good=(0.93, 1), tolerable=(0.88, 1)),
    LabellingFunction("symbol_share", good=(0, 0.01), tolerable=(0, 0.06)),
    LabellingFunction("capital_share", good=(0, 0.1), tolerable=(0, 0.4)),
    LabellingFunction("plain_word_share", good=(0.9, 1), tolerable=(0.7, 1)),
    LabellingFunction("word_length", good=(3, 9), tolerable=(2, 16)),
    LabellingFunction("doubled_word_share", good=(0, 0.05), tolerable=(0, 0.25)),
    LabellingFunction(
        "top_word_share", good=(0, 0.2), tolerable=(0, 0.3), least_words=30
    ),
    LabellingFunction(
        "repeated_word_share", good=(0, 0.4), tolerable=(0, 0.55), least_words=30
    ),
    LabellingFunction(
        "repeated_trigram_share", good=(0, 0.15), tolerable=(0, 0.4), least_words=30
    ),
)


def build_label_matrix(
    texts: pa.Array, labellers: tuple[LabellingFunction, ...]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labelling function."""
    metrics = measure(Words.of(texts, WHITESPACE_TABLE))
    return np.column_stack([labeller.vote(metrics) for labeller in labellers]).astype(
        np.int8
    )


def measure(words: Words) -> dict[str, np.ndarray]:
    """Compute quality metrics over each full text. Non-ASCII bytes count as letters."""

    def count_per_word(charset: bytes) -> np.ndarray:
        flags = words.data.tobytes().translate(
            bytes(byte in charset for byte in range(256))
        )
        return np.add.reduceat(
            np.frombuffer(flags, np.uint8), words.starts, dtype=np.int32
        )

    lengths = words.ends - words.starts
    capitals = count_per_word(bytes(range(ord("A"), ord("Z") + 1)))
    letters = capitals + count_per_word(
        bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)])
    )
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(words.totals(lengths), 1)
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        words.positions > 0
    )
    trigrams = np.where(
        words.remaining >= 3, words.run_hashes(3), words.remaining.view(np.uint64)
    )
    repeat_counts, top_word_counts = _count_repetitions(words, words.hashes)
    return {
        "words": words.counts,
        "letter_share": words.totals(letters) / n_bytes,
        "symbol_share": words.totals(count_per_word(SYMBOLS)) / n_bytes,
        "capital_share": words.totals(capitals) / n_bytes,
        "plain_word_share": words.totals((letters > 0) & (letters >= lengths - 1))
        / n_words,
        "word_length": words.totals(lengths) / n_words,
        "doubled_word_share": words.totals(repeats_previous) / n_words,
        "top_word_share": top_word_counts / n_words,
        "repeated_word_share": repeat_counts / n_words,
        "repeated_trigram_share": _count_repetitions(words, trigrams)[0] / n_words,
    }


def _count_repetitions(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates and occurrences of the most frequent hash per window, summed per text."""
    is_window_start = words.positions % _WINDOW_WORDS == 0
    keys = np.sort(np.cumsum(is_window_start) << 32 | hashes.astype(np.uint32))
    indices = np.arange(len(keys))
    seen_counts = indices - np.maximum.accumulate(
        np.where(np.diff(keys, prepend=0), indices, 0)
    )
    top_counts = np.zeros(len(keys))
    top_counts[is_window_start] = (
        np.maximum.reduceat(seen_counts, indices[is_window_start]) + 1
    )
    return words.totals(seen_counts > 0), words.totals(top_counts)


@dataclass(frozen=True)
class LabelModel:
    """Label model assuming votes are independent given the true class (Dawid and Skene, 1979).

    Abstentions are treated as uninformative; otherwise short texts would form their own class.

    Attributes:
        prior: Prior probability that a text is good.
        approval: Probability that a non-abstaining vote is GOOD, indexed by true class (bad, good)
            and labelling function.
    """

    prior: float
    approval: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on distinct vote rows and their text counts.

        Texts with at least two BAD votes are initialised as bad to prevent label switching.
        """
        p_good = np.where((votes == BAD).sum(axis=1) >= 2, 0.0, 1.0)
        for _ in range(max_iter):
            weights = np.stack([1 - p_good, p_good]) * counts
            good_vote_rates = (weights @ (votes == GOOD) + 1) / (
                weights @ (votes != ABSTAIN) + 2
            )
            model = cls((weights[1].sum() + 1) / (counts.sum() + 2), good_vote_rates)
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        given_bad, given_good = self.approval
        ratios = [given_good / given_bad, (1 - given_good) / (1 - given_bad)]
        log_ratio = np.log(np.select([votes == GOOD, votes == BAD], ratios, 1)).sum(
            axis=1
        )
        return sigmoid(log_ratio + math.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        return self.prior * self.approval[1] + (1 - self.prior) * (1 - self.approval[0])
