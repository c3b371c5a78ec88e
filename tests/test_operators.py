"""Test skew-resistant operators against plain Python, with one key in about a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from paytally.functions.measures import sums
from paytally.operators import joins
from paytally.operators.changelog import apply_changelog
from paytally.operators.diff import diff_rows, patch
from paytally.operators.graph import connected_components
from paytally.operators.percentiles import exact_percentiles
from paytally.operators.sequences import OrderedGroups
from paytally.operators.sessions import merge_sessions
from tests.support import (
    parse_datetime,
    to_multiset,
    create_dataframe,
    invoice,
    get_physical_plan,
    values,
)

pytestmark = pytest.mark.usefixtures("at_scale")


def generate_skewed_keys(count: int, seed: int = 0) -> list[int | None]:
    rng = random.Random(seed)
    return [rng.choice([0, None, rng.randrange(1, count)]) for _ in range(count)]


def measure_max_partition_share(df) -> float:
    row_counts = values(df.select("*", spark_partition_id().alias("task")))
    partition_sizes = Counter(row[-1] for row in row_counts.elements())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: joins.attach(df, lookup_df, "key", "weight"),
        lambda df, lookup_df: joins.look_up(df, lookup_df, "key"),
    ],
    ids=["attach", "look_up"],
)
def test_joins_are_exact_and_spread_hot_and_null_keys_across_partitions(
    spark, sql_settings, join
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = generate_skewed_keys(1500)
    weights = {
        key: n for key, n in Counter(keys).items() if key is not None and key % 7 != 1
    }
    joined_df = join(
        create_dataframe(spark, "id bigint, key bigint", enumerate(keys)),
        create_dataframe(spark, "key bigint, weight bigint", weights.items()),
    )
    assert values(joined_df) == to_multiset(
        *[(id, key, weights.get(key)) for id, key in enumerate(keys)]
    )
    assert measure_max_partition_share(joined_df) < 0.2


def test_attach_colocates_rows_so_grouping_needs_no_extra_shuffle(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(key, n % 97) for n, key in enumerate(generate_skewed_keys(1500))]
    weights = Counter(key for key, _ in rows if key is not None)
    joined_df = joins.attach(
        create_dataframe(spark, "key bigint, kind int", rows),
        create_dataframe(spark, "key bigint, weight bigint", weights.items()),
        "key",
        "weight",
        together=["kind"],
    )
    grouped_df = (
        joined_df.groupBy(joins.SHUFFLE_KEY, "key", "kind", "weight")
        .count()
        .drop(joins.SHUFFLE_KEY)
    )
    assert get_physical_plan(grouped_df).count("Exchange") == get_physical_plan(
        joined_df
    ).count("Exchange")
    expected = [
        (key, kind, weights.get(key), n) for (key, kind), n in Counter(rows).items()
    ]
    assert values(grouped_df) == to_multiset(*expected)
    assert measure_max_partition_share(joined_df) < 0.2


def test_hot_keys_beyond_the_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_LIMIT", 1)
    df = spark.range(90).selectExpr("id", "id % 3 AS key")
    joined_df = joins.attach(df, df.groupBy("key").count(), "key", "count")
    assert values(joined_df, "count") == {(30,): 90}


def test_tables_above_threshold_are_not_broadcast(spark, make_source, monkeypatch):
    lookup_df = make_source(invoice=[invoice(1), invoice(2)]).invoices.select("id")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    for right_df in (
        joins.broadcast_if_small(lookup_df),
        joins.broadcast_if_few_rows(lookup_df),
    ):
        assert "Broadcast" not in get_physical_plan(spark.range(5).join(right_df, "id"))


@pytest.mark.parametrize("words", [1, 1000])
def test_key_filter_has_no_false_negatives_and_pruning_is_exact_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 10).selectExpr("int(id) AS id")
    candidates, non_matches = map(values, joins.split_by_key_filter(df, keys_df))
    assert values(keys_df) <= candidates and candidates + non_matches == values(df)
    assert len(candidates) < 330 or words == 1
    assert values(joins.filter_by_keys(df, [keys_df])) == values(keys_df)


def test_ordered_groups_propagate_values_across_hot_key_chunks(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (key, n, n if rng.random() < 0.03 else None)
        for n, key in enumerate(generate_skewed_keys(600))
    ]
    expected = []
    for key, n, mark in rows:
        group = [row for row in rows if row[0] == key]
        marks = [row[2] for row in group if row[2] is not None]
        previous_mark = max((other for other in marks if other < n), default=None)
        next_mark = min((other for other in marks if other > n), default=None)
        expected.append(
            (
                key,
                n,
                mark,
                sum(row[1] for row in group if row[1] <= n),
                previous_mark,
                next_mark,
            )
        )

    groups = OrderedGroups.of(
        create_dataframe(spark, "key int, n int, mark int", rows), ["key"], ["n"]
    )
    assert groups.chunked.where("key = 0").select("_chunk").distinct().count() > 2
    groups = groups.with_running_sums(total=col("n")).with_previous(before=col("mark"))
    assert values(groups.with_next(after=col("mark")).rows()) == to_multiset(*expected)


def test_sessions_split_only_when_gap_exceeds_timeout_and_can_be_extended(spark):
    def timestamp_at(offset_seconds: float):
        return parse_datetime("2025-08-01 00:00") + timedelta(seconds=offset_seconds)

    def merge_intervals(*intervals):
        rows = [
            ("k", timestamp_at(start), timestamp_at(end), n)
            for start, end, n in intervals
        ]
        schema = "key string, session_start timestamp_ntz, session_end timestamp_ntz, n bigint"
        sessions_df = merge_sessions(
            create_dataframe(spark, schema, rows), ["key"], 60, sums("n")
        )
        return values(sessions_df, "session_start", "session_end", "n")

    events = [(second, second, 1) for second in (0, 0, 60, 120.5)]
    assert merge_intervals(*events) == to_multiset(
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(120.5), timestamp_at(120.5), 1),
    )
    assert merge_intervals((0, 900, 5), (130, 130, 1), (960, 960, 1)) == to_multiset(
        (timestamp_at(0), timestamp_at(960), 7)
    )


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = defaultdict(list)
    for key in generate_skewed_keys(400):
        groups[key].append(Decimal(rng.choice([700, rng.randint(-300, 3000)])) / 100)
    rows = [(key, value) for key, group in groups.items() for value in group]
    percentiles = (1, 50, 99, 100)
    input_df = create_dataframe(spark, "key bigint, v decimal(18,2)", rows)
    result_df = exact_percentiles(input_df, ["key"], "v", percentiles)
    assert values(result_df) == Counter(
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles],
        )
        for key, group in groups.items()
    )


def test_connected_components_resolves_long_shuffled_chain(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(501, 500)]
    components_df = connected_components(
        create_dataframe(spark, "high bigint, low bigint", edges)
    )
    assert values(components_df) == to_multiset(
        (501, 500), *[(node, 0) for node in range(1, 200)]
    )


_CHANGE_LOG_SCHEMA = "change_id bigint, op string, id bigint, v string"


def test_apply_changelog_uses_highest_change_id_per_key(spark):
    snapshot_df = create_dataframe(
        spark, "id bigint, v string", [(1, "kept"), (2, "old"), (3, "old")]
    )
    changelog = [
        (9, "U", 2, None),
        (1, "D", 2, None),
        (5, "D", 3, None),
        (4, "U", 3, "late"),
    ]
    changelog += [(6, "D", 7, None), (7, "I", 4, "new"), (7, "I", 4, "new")]
    current_df = apply_changelog(
        snapshot_df, create_dataframe(spark, _CHANGE_LOG_SCHEMA, changelog)
    )
    assert values(current_df) == to_multiset((1, "kept"), (2, None), (4, "new"))


def test_diff_and_patch_use_null_safe_equality(spark):
    schema = "k bigint, fixed bigint, v double"
    existing_df = create_dataframe(
        spark, schema, [(1, 1, None), (2, 1, 1.0), (3, 1, 1.0), (4, 1, 1.0)]
    )
    incoming_df = create_dataframe(
        spark, schema, [(1, 1, None), (2, 2, None), (3, 2, 1.0), (5, 1, 1.0)]
    )
    assert values(
        diff_rows(existing_df, incoming_df, ["k"]), "k", "change"
    ) == to_multiset(
        (1, None), (2, "update"), (3, "update"), (4, "delete"), (5, "insert")
    )
    assert values(
        patch(existing_df, incoming_df, ["k"], watched=["v"], written=["v"])
    ) == to_multiset(
        (1, 1, None, None), (2, 1, None, "update"), (3, 1, 1.0, None), (4, 1, 1.0, None)
    )
