import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from paytally.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_by_id,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, values


def brute_force_min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions of `sizes`."""

    @cache
    def min_max_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_max_size(end, remaining_shards - 1))
            for end in ends
        )

    return min_max_size(0, num_shards)


def sum_sizes_by_shard(assignments: dict) -> Counter:
    return sum(
        (Counter({row.shard: row.size}) for row in assignments.values()), Counter()
    )


@pytest.mark.parametrize("count, shards", [(90, 8), (40, 3), (3, 8), (5, 1)])
def test_max_shard_size_matches_optimal_contiguous_partition(
    spark, in_small_parts, count, shards
):
    rng = random.Random(count)
    sizes = [int(rng.lognormvariate(3, 1)) + 1 for _ in range(count)]
    docs_df = documents(
        spark, [(3 * n - 20, "x" * (size - 1)) for n, size in enumerate(sizes)]
    )
    assignments = collect_by_id(assign_shards(docs_df, shards, col("doc_id")))
    assert max(
        sum_sizes_by_shard(assignments).values()
    ) == brute_force_min_max_shard_size(sizes, shards)
    positions = [
        (assignments[id].shard, assignments[id].slot) for id in sorted(assignments)
    ]
    assert positions == sorted(positions) and positions[-1][0] < shards


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark, in_small_parts):
    rows = with_edge_case_rows(generate_text(n % 40, 200) for n in range(100))
    texts = deduplicate_texts_by_id(rows)
    assignments = collect_by_id(assign_shards(documents(spark, rows), 8))
    assert {id: row.size for id, row in assignments.items()} == {
        id: len(text.encode()) + 1 for id, text in texts.items()
    }
    assert len({(texts[id], row.shard) for id, row in assignments.items()}) == len(
        set(texts.values())
    )
    slots_by_shard = defaultdict(list)
    for row in assignments.values():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    docs_df = documents(
        spark, [(0, "x" * 999), *[(id, "x" * 9) for id in range(1, 31)]]
    )
    assignments = collect_by_id(assign_shards(docs_df, 4, col("doc_id")))
    assert sum_sizes_by_shard(assignments) == {0: 1000, 1: 100, 2: 100, 3: 100}


def test_writes_every_document_to_assigned_shard_and_slot(spark, tmp_path):
    docs_df = documents(spark, [(1, "a"), (2, None), (3, ""), (4, "d")])
    write_shards(
        docs_df, assign_shards(docs_df, 2, col("doc_id")), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "text", "shard", "slot") == to_multiset(
        ("a", 0, 0), (None, 0, 1), ("", 1, 0), ("d", 1, 1)
    )
