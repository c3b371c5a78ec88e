import random

import pytest

from paytally.llm.substring_dedup import DifferenceCover, remove_duplicate_substrings
from tests.llm.corpora import (
    collect_by_id,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)


def find_removed_positions(texts: dict[int, str], window: int) -> dict[int, set[int]]:
    seen, removed = set(), {id: set() for id in texts}
    for id, text in texts.items():
        words = split_on_whitespace(text)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[id].update(range(start, start + window))
            seen.add(ngram)
    return removed


@pytest.mark.parametrize(
    "window, cover", [(20, DifferenceCover()), (7, DifferenceCover(7, (0, 1, 3)))]
)
def test_removed_words_match_brute_force(spark, in_small_parts, window, cover):
    full_window = generate_text(1, window)
    partial_window = generate_text(2, window - 1)
    rows = with_edge_case_rows(
        [
            f"{generate_text(100 + n, n)} {full_window} {generate_text(200 + n, n % 3)}"
            for n in range(30)
        ]
        + [f"{generate_text(300 + n, n)} u{n} {partial_window} v{n}" for n in range(15)]
        + [" ".join(random.Random(n).choices("aab", k=150)) for n in range(10)]
        + [
            "echo " * 500,
            generate_text(3, 90),
            generate_text(3, 90).replace(" ", "\n\t"),
            generate_text(3, 90).upper(),
        ]
        + [generate_text(9003, 60_000)[-900:]]
    )
    random.Random(0).shuffle(rows)
    texts = deduplicate_texts_by_id(rows)
    deduplicated = collect_by_id(
        remove_duplicate_substrings(documents(spark, rows), window, cover)
    )
    assert deduplicated.keys() == texts.keys()
    for id, positions in find_removed_positions(texts, window).items():
        words, row = split_on_whitespace(texts[id]), deduplicated[id]
        assert (row.n_words, row.n_removed) == (len(words), len(positions))
        assert [n for start, end in row.removed for n in range(start, end)] == sorted(
            positions
        )
        assert split_on_whitespace(row.text) == [
            word for n, word in enumerate(words) if n not in positions
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(1, 20)
    rows = [(1, f" {passage}\n"), (2, f"Title\n\n{passage}\nThe\tend\n"), (3, passage)]
    deduplicated = collect_by_id(remove_duplicate_substrings(documents(spark, rows)))
    assert [deduplicated[id].text for id in (1, 2, 3)] == [
        f" {passage}\n",
        "Title\n\nThe\tend\n",
        "",
    ]


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError):
        DifferenceCover(13, (0, 1, 2, 3))
