import numpy as np
import pyarrow as pa
import pytest

from paytally.llm.quality import QualityModel
from paytally.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, measure
from paytally.llm.words import WHITESPACE_TABLE, Words
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import to_multiset, values


def junk(seed: int) -> str:
    words = generate_text(seed, 80).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        f"{words[0]} " * 80,
    ]
    return variants[seed % len(variants)]


def test_computes_metrics_for_short_text():
    metrics = measure(Words.of(pa.array(["", "GO go go go go |"]), WHITESPACE_TABLE))
    assert not any(values[0] for values in metrics.values())
    assert {name: values[1] for name, values in metrics.items()} == pytest.approx(
        {
            "words": 6,
            "letter_share": 10 / 11,
            "symbol_share": 1 / 11,
            "capital_share": 2 / 11,
            "plain_word_share": 5 / 6,
            "word_length": 11 / 6,
            "doubled_word_share": 3 / 6,
            "top_word_share": 4 / 6,
            "repeated_word_share": 3 / 6,
            "repeated_trigram_share": 1 / 6,
        }
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    is_good = rng.random((50_000, 1)) < 0.8
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.8, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == is_good.T) > np.mean(
        majority_vote == is_good.T
    )


def test_rejects_unseen_low_quality_and_blank_documents(spark, in_small_parts):
    training_rows = with_edge_case_rows(
        junk(n) if n % 5 == 0 else generate_text(n, 80) for n in range(400)
    )
    model = QualityModel.fit(documents(spark, training_rows), max_documents=300)
    good_rows = [(n, generate_text(n, 5 * n - 2495)) for n in range(500, 540)] + [
        (None, generate_text(1, 60_000))
    ] * 2
    bad_rows = [(n, junk(n)) for n in range(600, 640)] + [
        (700, None),
        (701, ""),
        (702, " \n"),
    ]
    scored_df = model.score(documents(spark, good_rows + bad_rows)).selectExpr(
        "doc_id", "score >= 0.5 AS good"
    )
    assert values(scored_df) == to_multiset(
        *[(id, True) for id, _ in good_rows], *[(id, False) for id, _ in bad_rows]
    )
