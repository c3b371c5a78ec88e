"""Range-partition ordered, indivisible groups into shards, minimising the largest shard's size.

The minimum capacity is found by binary search, checking each candidate by filling shards greedily.
The search works on *key ranges* and their total sizes rather than on individual groups, and assumes
that a range can be cut anywhere. Spark then splits only the ranges that contain a cut, and the
search repeats until every cut falls between two groups. This gives the exact optimum from at most
``2 ** SPLIT_BITS`` sums per cut and pass, regardless of the number of groups.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from paytally.llm.corpus import deduplicate_by_id, text_or_empty
from paytally.llm.groups import with_rank
from paytally.session import materialize_as_table

SPLIT_BITS = 10


class KeyRange(NamedTuple):
    """A range of group keys from ``first`` to ``last`` inclusive, with its total size."""

    first: int
    last: int
    size: int


def assign_shards(
    docs: DataFrame, num_shards: int, group_key: Column | None = None
) -> DataFrame:
    """Assign each document to one of ``num_shards`` shards, balanced by byte size.

    A document's size is its text's UTF-8 length plus one byte for a separator, so a null or empty
    text has size 1. A group that exceeds the shard capacity gets its own shard, and the rest are
    balanced without it. With too few groups, the trailing shards are empty. Rows with a null id are
    dropped, and the rest are deduplicated by id.

    Args:
        group_key: An integer column; null is treated as 0. Documents with the same key share a
            shard, and each shard covers a key range. The default, a hash of the text, co-locates
            identical texts and shuffles the corpus. Use ``doc_id`` to preserve corpus order.

    Returns:
        ``doc_id``, ``size``, ``shard`` and ``slot``, the zero-based position within the shard,
        ordered by key and id.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        xxhash64(text_or_empty()) if group_key is None else coalesce(group_key, lit(0))
    )
    doc_sizes = materialize_as_table(
        deduplicate_by_id(docs).select(
            "doc_id",
            key.cast("long").alias("key"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        )
    )
    assignments = doc_sizes.withColumn(
        "shard", _range_index(_find_shard_boundaries(doc_sizes, num_shards))
    )
    return with_rank(assignments, "shard", ["key", "doc_id"], "slot").drop("key")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to new ``shard=N`` Parquet partitions, with files ordered by ``slot``.

    Existing ``shard`` and ``slot`` columns in ``docs`` are replaced.
    """
    shard_slots = assignments.select("doc_id", "shard", "slot")
    assigned_docs = (
        deduplicate_by_id(docs).drop("shard", "slot").join(shard_slots, "doc_id")
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(doc_sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the start key of every shard except the first."""
    key_ranges = _split_key_ranges(doc_sizes, [KeyRange(-(1 << 63), (1 << 63) - 1, 0)])
    while key_ranges:
        offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
        cuts = _find_greedy_cuts(
            key_ranges,
            offsets,
            _find_min_capacity(key_ranges, offsets, num_shards),
            num_shards,
        )
        indexed_cuts = [
            (bisect_right(offsets, cut) - 1, cut) for cut in cuts if cut < offsets[-1]
        ]
        ranges_to_split = {
            key_ranges[index] for index, cut in indexed_cuts if cut > offsets[index]
        }
        if not ranges_to_split:
            return [key_ranges[index].first for index, _ in indexed_cuts]
        key_ranges = sorted(
            [
                *(set(key_ranges) - ranges_to_split),
                *_split_key_ranges(doc_sizes, sorted(ranges_to_split)),
            ]
        )
    return []


def _find_min_capacity(
    key_ranges: Sequence[KeyRange], offsets: Sequence[int], num_shards: int
) -> int:
    low, high = 1, offsets[-1]
    while low < high:
        capacity = (low + high) // 2
        if (
            _find_greedy_cuts(key_ranges, offsets, capacity, num_shards)[-1]
            == offsets[-1]
        ):
            high = capacity
        else:
            low = capacity + 1
    return low


def _find_greedy_cuts(
    key_ranges: Sequence[KeyRange],
    offsets: Sequence[int],
    capacity: int,
    num_shards: int,
) -> list[int]:
    """Return each shard's end offset in bytes when shards are filled greedily to ``capacity``."""
    cuts, start = [], 0
    for _ in range(num_shards):
        end = min(start + capacity, offsets[-1])
        index = bisect_right(offsets, end) - 1
        if end > offsets[index] and key_ranges[index].first == key_ranges[index].last:
            end = offsets[index] if offsets[index] > start else offsets[index + 1]
        cuts.append(start := end)
    return cuts


def _split_key_ranges(
    doc_sizes: DataFrame, key_ranges: Sequence[KeyRange]
) -> list[KeyRange]:
    """Split each of the sorted ranges on the most significant bits in which its keys differ."""
    shifts = [
        max(0, (key_range.last - key_range.first).bit_length() - SPLIT_BITS)
        for key_range in key_ranges
    ]

    def lookup_by_range(values: Sequence[int], data_type: str) -> Column:
        return array(*[lit(value).cast(data_type) for value in values])[col("run")]

    subranges = (
        doc_sizes.where(col("key") >= key_ranges[0].first)
        .withColumn(
            "run", _range_index([key_range.first for key_range in key_ranges[1:]])
        )
        .where(
            col("key")
            <= lookup_by_range([key_range.last for key_range in key_ranges], "long")
        )
        .groupBy(
            "run",
            call_function("shiftright", col("key"), lookup_by_range(shifts, "int")),
        )
        .agg(struct(F.min("key"), F.max("key"), F.sum("size")).alias("part"))
    )
    return sorted(KeyRange(*row.part) for row in subranges.select("part").collect())


def _range_index(boundaries: Sequence[int], base_index: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` <= ``key``."""
    if not boundaries:
        return lit(base_index)
    middle = len(boundaries) // 2
    left = _range_index(boundaries[:middle], base_index)
    right = _range_index(boundaries[middle + 1 :], base_index + middle + 1)
    return when(col("key") < boundaries[middle], left).otherwise(right)
