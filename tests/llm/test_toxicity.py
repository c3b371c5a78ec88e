import random
from itertools import pairwise, product

import numpy as np
import pytest

from paytally.llm.crf import ChainCrf
from paytally.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, create_dataframe, values

# Synthetic placeholders for toxic words.
INSULTS = ["zzgrub", "zzwörm", "qqdolt"]
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for position in rng.sample(range(60), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def enumerate_tag_sequences(
    crf: ChainCrf, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    transition_scores = [
        sum(crf.transitions[pair] for pair in pairwise(tags)) for tags in tag_sequences
    ]
    weights = np.exp(tag_sequences @ scores + transition_scores)
    return tag_sequences, weights / weights.sum()


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(np.zeros(1), np.array([[2.0, -3.0], [-1.0, 2.5]]))
    chains = [rng.normal(0, 2, length) for length in (9, 1, 4)]
    expected = [
        probs @ tags
        for tags, probs in (enumerate_tag_sequences(crf, chain) for chain in chains)
    ]
    has_previous = np.concatenate([np.arange(len(chain)) > 0 for chain in chains])
    assert crf.marginals(np.concatenate(chains), has_previous) == pytest.approx(
        np.concatenate(expected)
    )


def test_crf_learns_span_continuation():
    # Feature 2 is inside a span only after feature 1.
    features = np.array([0, 1, 2, 0, 0, 2, 0, 0] * 50)[:, None]
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0] * 50)
    has_previous = np.arange(400) % 8 > 0
    crf = ChainCrf.fit(features, tags, has_previous, size=3, penalty=0.01)
    assert crf.marginals(crf.scores(features), has_previous) == pytest.approx(
        tags, abs=0.02
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = with_edge_case_rows(
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60)
        for n in range(300)
    )
    duplicates = [
        (1000 + n, f"{generate_toxic_text(0)} harmless bystander") for n in range(40)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (id, 1) for id, _ in duplicates
    ]
    labels += [(None, 1), (9001, None), (-7, 0), (5, 0), (9006, 0), (777_777, 1)]
    return ToxicityModel.fit(
        documents(spark, rows + duplicates),
        create_dataframe(spark, LABELS, labels),
        150,
    )


def test_classifies_unseen_documents(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(500, 560)
    ]
    rows += [
        (601, f"{generate_text(1, 2000)} {generate_toxic_text(1) * 9}"),
        (602, "harmless bystander " * 3),
    ]
    results = collect_by_id(model.score(documents(spark, rows)))
    assert {id: int(row.score >= 0.5) for id, row in results.items()} == {
        n: n % 2 for n, _ in rows
    }


def test_spans_use_code_point_offsets(spark, model):
    text = f"😀 {generate_text(1, 5)} “ZZWÖRM”, {generate_text(2, 5)}\nqqdolt!"
    spans = collect_by_id(model.score(documents(spark, [(1, "é" * 9), (2, text)])))[
        2
    ].spans
    assert [text[start:end] for start, end in spans] == ["“ZZWÖRM”", "qqdolt"]


def test_edge_case_rows_get_low_scores(spark, model):
    rows = with_edge_case_rows([])
    low_score_df = model.score(documents(spark, rows)).where("score BETWEEN 0 AND 0.49")
    assert values(low_score_df, "doc_id") == to_multiset(*[(id,) for id, _ in rows])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    scored_df = ToxicityModel.fit(
        docs_df, create_dataframe(spark, LABELS, labels)
    ).score(docs_df)
    assert scored_df.where("score < 0.5 AND size(spans) = 0").count() == 2
