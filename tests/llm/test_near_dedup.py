import random
from itertools import combinations

import pytest
from pyspark.sql.functions import avg, expr

from paytally.llm.corpus import select_texts
from paytally.llm.minhash import MinHash
from paytally.llm.near_dedup import find_near_copies
from tests.llm.corpora import (
    collect_by_id,
    deduplicate_texts_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(lowercase_ascii(text))
    starts = range(max(1, len(words) - width + 1))
    return {tuple(words[start : start + width]) for start in starts if words}


def brute_force_near_dedup(texts: dict[int, str], width: int) -> dict[int, tuple]:
    shingle_sets = {id: shingles(text, width) for id, text in texts.items()}
    roots = {id: id for id in texts}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                id: min_root if root == max_root else root for id, root in roots.items()
            }
    return {id: (id, len(shingle_sets[id]), roots[id], roots[id] == id) for id in texts}


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbers(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups_match_brute_force(spark, in_small_parts, width):
    rows = with_edge_case_rows(
        [apply_random_edits(generate_text(1, 150), n % 8, n) for n in range(80)]
        + [
            apply_random_edits(
                apply_random_edits(generate_text(1, 150), 5, 0), n % 3, n
            )
            for n in range(100, 120)
        ]
        + [apply_random_edits(generate_text(2, 150), 2 + n % 2, n) for n in range(30)]
        + [numbers(8 * n, 8 * n + 100) for n in range(20)]
        + [f"{generate_text(3, 60)} {generate_text(400 + n, n)}" for n in range(1, 30)]
        + [generate_text(4, 40)] * 12
        + [
            "Two words",
            "two\nWORDS",
            "two words more",
            "É",
            "é",
            apply_random_edits(generate_text(9003, 60_000), 9, 1),
        ]
    )
    result_df = find_near_copies(
        documents(spark, rows), minhash=MinHash(shingle_words=width)
    )
    assert collect_by_id(result_df) == brute_force_near_dedup(
        deduplicate_texts_by_id(rows), width
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [numbers(0, 104), numbers(0, 84), numbers(1000, 1104), numbers(1000, 1083)]
    results = collect_by_id(find_near_copies(documents(spark, list(enumerate(texts)))))
    assert [results[id].component_id for id in range(4)] == [0, 0, 2, 3]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    shifts = [0, 20, 100, 300]
    pairs = [(1000 * n, shift) for n, shift in enumerate(shifts * 50)]
    rows = [(start, numbers(start, start + 300)) for start, _ in pairs]
    rows += [
        (start + 1, numbers(start + shift, start + shift + 300))
        for start, shift in pairs
    ]
    signatures_df = minhash.sign(select_texts(documents(spark, rows)))
    shifted_df = signatures_df.selectExpr("doc_id - 1 AS doc_id", "signature AS other")
    mean_similarity = avg(minhash.similarity(minhash.distance("signature", "other")))
    means_df = (
        signatures_df.join(shifted_df, "doc_id")
        .groupBy(expr("doc_id div 1000 % 4"))
        .agg(mean_similarity)
    )
    expected = {n: (300 - shift) / (300 + shift) for n, shift in enumerate(shifts)}
    assert dict(means_df.collect()) == pytest.approx(expected, abs=0.03)
