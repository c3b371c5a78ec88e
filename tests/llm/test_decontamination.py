import random

from paytally.llm.decontamination import find_contamination
from paytally.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    tokenize_alphanumeric,
    collect_by_id,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, create_dataframe, values

ITEMS = "item_id bigint, text string"


def build_ngrams(text: str | None, window: int) -> list[list[str]]:
    words = tokenize_alphanumeric(text)
    width = min(window, len(words))
    return [
        words[start : start + width] for start in range(len(words) - width + 1) if words
    ]


def brute_force_contamination(
    words: list[str], items: list, window: int, slop: int
) -> tuple:
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, text in items:
        for ngram in build_ngrams(text, window):
            for start in (n for n, word in enumerate(words) if word == ngram[0]):
                span_words = iter(words[start : start + len(ngram) + slop])
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    exact_ids.add(item_id)
                elif all(word in span_words for word in ngram):
                    near_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(exact_ids - {None}),
        sorted(near_ids - exact_ids - {None}),
    )


def test_contamination_matches_brute_force(spark, in_small_parts):
    def generate_letters(seed: int, count: int) -> str:
        return " ".join(
            random.Random(seed).choices(["a", "B,", "c-é", "d", "7"], k=count)
        )

    items = [(n, generate_letters(1000 + n, 3 + n)) for n in range(14)]
    items += [
        (20, None),
        (21, "..."),
        (22, "echo " * 9),
        (None, "without any id"),
        items[0],
    ]
    items += [(23, generate_text(9003, 60_000)[-70:]), (24, "lone"), (24, "two texts")]
    rows = with_edge_case_rows(
        [generate_letters(n, 4 * n) for n in range(50)]
        + ["Echo! " * 300, "without", "any id", "without any ID", "lone alone lone"]
    )
    report_df = find_contamination(
        documents(spark, rows), create_dataframe(spark, ITEMS, items), window=6
    )
    assert {id: row[1:] for id, row in collect_by_id(report_df).items()} == {
        id: brute_force_contamination(
            tokenize_alphanumeric(text), items, window=6, slop=2
        )
        for id, text in deduplicate_texts_by_id(rows).items()
    }


def test_persisted_index_returns_exact_and_proximity_spans(spark, tmp_path):
    rows = [
        (1, "So: one, two, three, four."),
        (2, "one two and three"),
        (3, "three two one"),
    ]
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    items_df = create_dataframe(
        spark, "item_id string, text string", [("q", "One two three four")]
    )
    assert values(index.search(items_df, window=3, slop=1)) == to_multiset(
        (1, "q", 1, 5, True), (2, "q", 0, 4, False)
    )
    assert values(
        find_contamination(index, create_dataframe(spark, ITEMS, [])),
        "n_words",
        "n_hit",
    ) == to_multiset((5, 0), (4, 0), (3, 0))
