"""Detect benchmark contamination in documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from paytally.llm.positional_index import PositionalIndex
from paytally.session import new_scratch_path


def find_contamination(
    docs: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Return the matching benchmark items and the number of matched words for each document.

    A word counts as a hit if it is part of an exact match of ``window`` consecutive words of an
    item, or of an entire shorter item. Proximity matches are listed for review but are not hits.

    Null and empty texts have no words in either input. Documents with a null id are dropped, and
    the rest are deduplicated by id. An item with a null id produces hits but cannot be listed.

    Args:
        docs: Documents, or a prebuilt index of them, which can be reused across benchmarks.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        slop: How many extra words a proximity match may have between the words of a window.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``items`` (sorted ids of items with an
        exact match) and ``near_items`` (sorted ids of items with only a proximity match).
    """
    index = docs
    if isinstance(docs, DataFrame):
        index = PositionalIndex.build(
            docs, new_scratch_path(docs.sparkSession, "index")
        )

    is_exact = col("exact")
    item_id = col("item_id")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = greatest(
        "start", F.max(when(is_exact, col("end"))).over(preceding_rows)
    )
    new_words = when(is_exact, greatest(col("end") - covered_end, lit(0))).otherwise(0)
    exact_items = sort_array(collect_set(when(is_exact, item_id)))
    return (
        index.documents()
        .join(index.search(benchmark, window, slop), "doc_id", "left")
        .withColumn("new_words", new_words)
        .groupBy("doc_id", "n_words")
        .agg(
            F.sum("new_words").alias("n_hit"),
            (F.sum("new_words") > 0).alias("contaminated"),
            exact_items.alias("items"),
            sort_array(array_except(collect_set(item_id), exact_items)).alias(
                "near_items"
            ),
        )
    )
