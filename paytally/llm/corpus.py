"""Filter and join documents while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_replace,
    struct,
    xxhash64,
)

from paytally.operators.joins import split_by_key_filter
from paytally.session import materialize_as_table

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are treated as
    one document; if their texts differ, the one that sorts last is kept.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    counts = valid_docs.select("doc_id").groupBy("doc_id").count()
    duplicate_ids = materialize_as_table(counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return valid_docs
    candidates, unique_docs = split_by_key_filter(valid_docs, duplicate_ids)
    deduped = candidates.groupBy("doc_id").agg(
        max_by(struct("*"), text_or_empty()).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized ``annotations`` on ``doc_id``, shuffling only documents that may match."""
    candidates, unmatched = split_by_key_filter(docs, annotations.select("doc_id"))
    joined = candidates.join(annotations, "doc_id", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``. Retained rows are rarely shuffled."""
    rejected_ids = materialize_as_table(rejected.select("doc_id"))
    candidates, unmatched = split_by_key_filter(docs, rejected_ids)
    return unmatched.unionByName(candidates.join(rejected_ids, "doc_id", "left_anti"))


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of a narrow DataFrame by hashing the id."""
    return (
        df.where(col("doc_id").isNotNull()).orderBy(xxhash64("doc_id")).limit(max_rows)
    )
