"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

type Rows = list[tuple[int | None, str | None]]

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "né", "ru", "st", "o"], repeat=4)
]

# Column names the operators also use, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "_bits _word bucket count end found group_size kept key length row score shard size slot start "
    "starts toxic words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def with_edge_case_rows(texts: Iterable[str | None]) -> Rows:
    """Assign sequential ids, then append null, empty, very long, null-id and duplicate rows."""
    return [
        *enumerate(texts),
        (-7, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, generate_text(9003, 60_000)),
        (9004, "x" * 100_000),
        (9005, "İstanbul K 😀 ß\x00 É\x1c."),
        (9006, generate_text(9006, 30)),
        (9006, generate_text(9006, 30)),
        (9007, "one of two texts"),
        (9007, "two texts under one id"),
        (None, generate_text(9006, 30)),
        (None, None),
        (2**62, None),
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return (
        create_dataframe(spark, "doc_id bigint, text string", rows)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def deduplicate_texts_by_id(rows: Rows) -> dict[int, str]:
    """Return the text that sorts last for each non-null id, in id order. Null texts become ""."""
    return dict(sorted((id, text or "") for id, text in rows if id is not None))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def lowercase_ascii(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text or ""))
