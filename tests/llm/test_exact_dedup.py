import re
from collections import defaultdict

from pyspark.sql.functions import lower

from paytally.llm.exact_dedup import find_copies
from tests.llm.corpora import (
    deduplicate_texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, values


def test_duplicate_groups_match_full_text_comparison(spark, in_small_parts):
    prefix = generate_text(1, 80)
    rows = with_edge_case_rows(
        ["a b", "a \t\n b", "a\rb", " a b", "a b ", "A b", "a b", "b a", " "]
        + [prefix + suffix for suffix in ("x", "y", "x")]
        + [generate_text(2, 50)] * 30
        + [generate_text(9003, 60_000)]
    )
    groups = defaultdict(list)
    for id, text in deduplicate_texts_by_id(rows).items():
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(id)
    expected = [
        (id, ids[0], len(ids), id == ids[0]) for ids in groups.values() for id in ids
    ]
    assert values(find_copies(documents(spark, rows))) == to_multiset(*expected)


def test_applies_custom_normalization_before_comparing(spark):
    duplicates_df = find_copies(
        documents(spark, [(1, "Ab"), (2, "aB"), (3, "ab ")]), normalize=lower
    )
    assert values(duplicates_df, "doc_id", "keep_id") == to_multiset(
        (1, 1), (2, 1), (3, 3)
    )
