"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated documents, in
that order, then tokenises and packs the rest. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last only filters rows
and preserves all input columns, regardless of their names.

Every stage treats null text as empty, drops rows with a null id, deduplicates by id, and returns
an empty result for empty input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paytally.llm.corpus import deduplicate_by_id, read_table, without
from paytally.llm.decontamination import find_contamination
from paytally.llm.exact_dedup import find_copies
from paytally.llm.near_dedup import find_near_copies
from paytally.llm.packing import tokenize_and_split, pack, get_tokenizer_path
from paytally.llm.toxicity import ToxicityModel
from paytally.session import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop documents that score 0.5 or higher."""
    labels = read_table(spark, sf_dir, "labels")
    return _drop_rejected(
        docs, lambda df: ToxicityModel.fit(df, labels).score(df), "score >= 0.5"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text, including empty text, keeping the lowest id."""
    return _drop_rejected(docs, find_copies, "NOT kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return _drop_rejected(docs, find_near_copies, "NOT kept")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs, partial(find_contamination, benchmark=benchmark, slop=0), "contaminated"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a packed sequence."""
    return pack(tokenize_and_split(docs, get_tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _drop_rejected(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], reject_condition: str
) -> DataFrame:
    """Drop documents whose row in the operator's output matches ``reject_condition``."""
    docs = deduplicate_by_id(docs)
    rejected_ids = materialize_result(
        docs.sparkSession,
        lambda: operator(docs).where(reject_condition).select("doc_id"),
    )
    return without(docs, rejected_ids)
