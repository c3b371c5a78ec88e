"""Find exact duplicates in stages: compare lengths, then prefix hashes, then full hashes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    substring,
    xxhash64,
)

from paytally.llm.corpus import collapse_whitespace, deduplicate_by_id, select_texts
from paytally.llm.groups import get_rows_with_duplicate_keys
from paytally.operators.joins import split_by_key_filter
from paytally.session import materialize_as_table


def find_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = collapse_whitespace,
    prefix_chars: int = 256,
) -> DataFrame:
    """Map each document to the canonical document among those with identical text.

    The first scan computes each text's length and prefix hash. A document with a unique length, or
    a unique combination of length and prefix, has no duplicates. Only the remaining candidates are
    read again and hashed in full with SHA-256. No text is shuffled.

    Null and empty texts are treated as equal. Rows with a null id are dropped, and the rest are
    deduplicated by id.

    Args:
        normalize: Normalization applied to texts before comparison.
        prefix_chars: Number of characters in the prefix hash. Does not affect the result.

    Returns:
        ``doc_id``, ``keep_id`` (the smallest id with identical text), ``group_size`` and ``kept``.
    """
    corpus = select_texts(deduplicate_by_id(docs))
    normalized = normalize(col("text"))
    length = octet_length(normalized)
    prefix_hash = xxhash64(length, substring(normalized, 1, prefix_chars))
    fingerprints = materialize_as_table(
        corpus.select(
            "doc_id", length.cast("long").alias("length"), prefix_hash.alias("prefix")
        )
    )

    same_length = materialize_as_table(
        get_rows_with_duplicate_keys(fingerprints, "length").select("doc_id", "prefix")
    )
    same_prefix = materialize_as_table(
        get_rows_with_duplicate_keys(same_length, "prefix").select("doc_id")
    )
    candidates, _ = split_by_key_filter(corpus, same_prefix)
    digests = materialize_as_table(
        candidates.select("doc_id", sha2(normalized, 256).alias("digest"))
    )
    duplicates = get_rows_with_duplicate_keys(
        digests, "digest", keep_id=F.min("doc_id")
    )

    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )
