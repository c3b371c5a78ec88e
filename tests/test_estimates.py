"""Test that approximate aggregations stay within their documented error bounds."""

import math

from paytally.jobs.queries import approx_user_count_rollup
from paytally.jobs.rollups import PayerSketches
from paytally.plans.sql import (
    IS_H2H,
    extract_extra_field,
    microseconds_between,
    moscow_period,
    union,
)
from paytally.reports import estimates, queries
from paytally.reports.sql import INVOICES_WITH_CARD
from tests.support import days, run_duckdb_query, invoice, values

_INVOICES_WITH_PAYER_SQL = (
    "invoice WHERE payer_id IS NOT NULL AND created_at IS NOT NULL"
)


def assert_close_payer_counts(df, folder: str, query: str) -> None:
    """Assert that the last column is within 5% or 2 of the query result and the rest are equal."""
    exact_counts = {
        row[:-1]: row[-1] for row in run_duckdb_query(folder, query).fetchall()
    }
    actual = df.collect()
    assert len(actual) == len(exact_counts)
    for *key, estimate in actual:
        count = exact_counts[tuple(key)]
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_payer_counts_per_period(spark, folder):
    period_queries = [
        f"""SELECT '{unit[0].upper()}' AS granularity, {moscow_period(unit)} AS date_start,
            client_id, count(*), count(DISTINCT payer_id)
        FROM {_INVOICES_WITH_PAYER_SQL} AND {IS_H2H} GROUP BY ALL"""
        for unit in ("day", "week", "month")
    ]
    assert_close_payer_counts(
        approx_user_count_rollup(spark, folder), folder, union(*period_queries)
    )


def test_storing_daily_sketches_is_idempotent(spark, make_source, tmp_path):
    source = make_source(invoice=[invoice(1), invoice(2), invoice(3, payer_id="")])
    sketches = PayerSketches(spark, str(tmp_path))
    for _ in range(2):
        sketches.store(source, days("2025-08-01"))
    assert values(sketches.estimates(), "orders_count", "user_estimate") == {(3, 2): 3}


def test_approx_rolling_active_payers(spark, folder):
    query = f"""
        WITH orders AS (SELECT *, {moscow_period("day")} AS day FROM {_INVOICES_WITH_PAYER_SQL})
        SELECT d.client_id, d.day, count(*), count(DISTINCT payer_id)
        FROM (SELECT DISTINCT client_id, day FROM orders) d JOIN orders o
            ON o.client_id IS NOT DISTINCT FROM d.client_id AND o.day BETWEEN d.day - 29 AND d.day
        GROUP BY 1, 2"""
    actual_df = queries.approx_active_payers_rolling(spark, folder)
    assert_close_payer_counts(actual_df, folder, query)


def test_approx_close_time_quantiles(spark, folder):
    query = f"""
        SELECT order_type, {moscow_period("week")}, coalesce({extract_extra_field("binInfo.bankName")}, '-'),
            list_sort(list({microseconds_between()} / 1e6))
        FROM (
            SELECT 'invoice' AS order_type, * FROM invoice
            UNION ALL BY NAME SELECT 'payout' AS order_type, * FROM withdraw_engine
        )
        WHERE created_at IS NOT NULL AND finished_at IS NOT NULL GROUP BY 1, 2, 3"""
    durations_by_group = {
        row[:3]: row[3] for row in run_duckdb_query(folder, query).fetchall()
    }
    actual = queries.approx_close_time_quantiles(spark, folder).collect()
    assert len(actual) == len(durations_by_group)
    for row in actual:
        durations = durations_by_group[row[:3]]
        assert row.finished_count == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.005) * len(durations)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(durations) + 1), len(durations)
            )
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def assert_heavy_hitters(df, counts: dict[str, int], one_in: int) -> None:
    total = sum(counts.values())
    rows_by_pan = {row.pan: row for row in df.collect()}
    assert rows_by_pan.keys() >= {
        pan for pan, count in counts.items() if count * one_in > total
    }
    for pan, row in rows_by_pan.items():
        assert row.total_orders == total
        assert (
            abs(row.orders_estimate - counts[pan]) <= total / one_in / 2 <= counts[pan]
        )


def test_heavy_hitter_cards(spark, folder):
    counts = run_duckdb_query(
        folder, f"SELECT pan, count(*) FROM ({INVOICES_WITH_CARD}) GROUP BY 1"
    ).fetchall()
    assert_heavy_hitters(
        queries.approx_heavy_cards(spark, folder), dict(counts), one_in=1000
    )


def test_heavy_hitter_cards_when_cardinality_exceeds_sketch_size(spark):
    pan_expr = "string(if(id % 3 = 0, 0, if(id % 3 = 1, id, floor(log2(id)))))"
    cards_df = spark.range(30_000).selectExpr("id", f"{pan_expr} AS pan")
    invoices_df = cards_df.selectExpr(
        "id", "to_json(named_struct('cardDetails', struct(pan))) AS extra"
    )
    counts = dict(cards_df.groupBy("pan").count().collect())
    assert_heavy_hitters(
        estimates.find_heavy_hitter_cards(invoices_df, one_in=100), counts, one_in=100
    )
