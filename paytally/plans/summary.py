"""The payment summary: orders by period, currency, issuer, payer cluster, engine and client.

Each order type is scanned and parsed once, regardless of the granularities and ranges requested.
Orders are pre-aggregated to exact totals at the finest grain needed, then rolled up. Distinct
payer counts are not additive, so invoice totals stay grouped by payer until the final aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, stack, when

from paytally.functions.clusters import cluster_label
from paytally.functions.measures import TOTAL_COLUMNS, order_totals, published, sums
from paytally.functions.times import (
    any_of,
    between_days,
    by_granularity,
    to_local_date,
    period_end,
    period_start,
)
from paytally.operators.frames import empty_frame, union_by_name
from paytally.operators.joins import attach, split_by_key_filter
from paytally.periods import DayRange, Slice, merge_ranges
from paytally.plans.extracts import (
    enrich_orders,
    get_reported_invoices,
    get_reported_payouts,
)
from paytally.plans.payers import is_in_payer_history
from paytally.rules import (
    DEFAULT_RULES,
    INVOICE_SUCCESS,
    PAYOUT_SUCCESS,
    UNKNOWN,
    Rules,
)
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import SUMMARY

# Order-level dimensions. The seventh dimension, cluster, is derived from the payer's history.
ORDER_DIMENSIONS = (
    "currency",
    "payment_system",
    "bank_name",
    "bank_country",
    "engine",
    "client_name",
)
DIMENSIONS = (*ORDER_DIMENSIONS, "cluster")


def payment_summary(
    source: PaymentSource,
    slices: Sequence[Slice],
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute unrounded summary rows for the orders in the given slices.

    A slice that covers part of a week or month is labelled with the full period but includes only
    orders in its own date range; loads expand their slices to period boundaries first. Orders in
    overlapping slices are counted once.

    Args:
        history: Precomputed ``orders_count`` per ``payer_id``. If omitted, counts are computed from
            two columns of the invoice history, only for the payers in these slices.
    """
    slices = SUMMARY.checked(slices)
    totals = []
    if type_slices := [slice_ for slice_ in slices if slice_.order_type == "invoice"]:
        totals.append(_compute_invoice_totals(source, type_slices, rules, history))
    if type_slices := [slice_ for slice_ in slices if slice_.order_type == "payout"]:
        totals.append(_compute_payout_totals(source, type_slices, rules))
    if not totals:
        return empty_frame(source.spark, SUMMARY.schema)
    df = union_by_name(totals).withColumn(
        "date_end", by_granularity(period_end, "date_start")
    )
    return df.selectExpr(published(*SUMMARY.columns))


def compute_payer_totals(
    source: PaymentSource,
    granularity: str,
    ranges: Sequence[DayRange],
    dimensions: Sequence[str] = ORDER_DIMENSIONS,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Aggregate reported invoices by ``period``, dimensions and payer, and add the cluster."""
    invoices = get_reported_invoices(source, rules, ranges, rules.zone)
    totals = (
        enrich_orders(invoices, source)
        .withColumnRenamed("id", "order_id")
        .groupBy("payer_id", *build_grouping_columns(granularity, dimensions, rules))
        .agg(*order_totals(INVOICE_SUCCESS))
    )
    if history is None:
        payer_invoices = source.created("invoice", [rules.history, *ranges], rules.zone)
        if not any(day_range.covers(rules.history) for day_range in ranges):
            payer_invoices, _ = split_by_key_filter(
                payer_invoices, invoices.select("payer_id")
            )
        # A payer's join weight also includes reported orders outside the history range.
        payer_counts = (
            payer_invoices.where("payer_id IS NOT NULL")
            .groupBy("payer_id")
            .agg(
                count_if(is_in_payer_history(rules)).alias("history"),
                expr("count(*) AS weight"),
            )
        )
    else:
        payer_counts = history.selectExpr(
            "payer_id", "orders_count AS history", "orders_count AS weight"
        )
    joined = attach(totals, payer_counts, "payer_id", "weight")
    return joined.withColumn("cluster", cluster_label("history")).drop(
        "history", "weight"
    )


def _compute_invoice_totals(
    source: PaymentSource, slices: list[Slice], rules: Rules, history: DataFrame | None
) -> DataFrame:
    ranges = [slice_.days for slice_ in slices]
    period_starts = _get_period_starts(slices)
    if len(period_starts) == 1:
        totals = compute_payer_totals(
            source, slices[0].granularity, ranges, rules=rules, history=history
        )
        return _aggregate_totals(
            _with_period_columns(totals, slices[0].granularity),
            "invoice",
            "count(payer_id)",
        )

    # Count each payer only on their first active day in a period, so distinct counts are additive.
    payer_window = Window.partitionBy("payer_id", *ORDER_DIMENSIONS).orderBy("period")
    preceding_rows = payer_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_totals = compute_payer_totals(
        source, "D", ranges, rules=rules, history=history
    ).withColumns(
        {
            f"seen_{grain}": F.max(start).over(preceding_rows)
            for grain, start in period_starts.items()
        }
    )
    last_seen_cases = " ".join(
        f"WHEN '{grain}' THEN seen_{grain}" for grain in period_starts
    )
    new_payer = (
        f"if(date_start <=> CASE granularity {last_seen_cases} END, NULL, payer_id)"
    )
    return _aggregate_totals(
        _explode_to_periods(daily_totals, period_starts),
        "invoice",
        f"count({new_payer})",
    )


def _compute_payout_totals(
    source: PaymentSource, slices: list[Slice], rules: Rules
) -> DataFrame:
    period_starts = _get_period_starts(slices)
    grain = slices[0].granularity if len(period_starts) == 1 else "D"
    attempts = get_reported_payouts(
        source, rules, [slice_.days for slice_ in slices], rules.zone
    )
    totals = (
        enrich_orders(attempts, source)
        .groupBy(*build_grouping_columns(grain, ORDER_DIMENSIONS, rules))
        .agg(*order_totals(PAYOUT_SUCCESS), expr(f"'{UNKNOWN}' AS cluster"))
    )
    periods = (
        _with_period_columns(totals, grain)
        if len(period_starts) == 1
        else _explode_to_periods(totals, period_starts)
    )
    return _aggregate_totals(periods, "payout", user_count="0L")


def build_grouping_columns(
    granularity: str, dimensions: Sequence[str], rules: Rules
) -> list[Column]:
    period = period_start(to_local_date("created_at", rules.zone), granularity).alias(
        "period"
    )
    return [
        period,
        *[expr(f"coalesce({name}, '{UNKNOWN}') AS {name}") for name in dimensions],
    ]


def _get_period_starts(slices: list[Slice]) -> dict[str, Column]:
    """Map each granularity to a period start expression that is null for days not requested."""

    def build_start_expr(granularity: str) -> Column:
        ranges = merge_ranges(
            slice_.days for slice_ in slices if slice_.granularity == granularity
        )
        is_requested = any_of(between_days("period", day_range) for day_range in ranges)
        return when(is_requested, period_start("period", granularity))

    return {
        grain: build_start_expr(grain)
        for grain in sorted({slice_.granularity for slice_ in slices})
    }


def _with_period_columns(totals: DataFrame, granularity: str) -> DataFrame:
    return totals.selectExpr(
        "*", f"'{granularity}' AS granularity", "period AS date_start"
    )


def _explode_to_periods(
    daily_totals: DataFrame, period_starts: dict[str, Column]
) -> DataFrame:
    stack_args = [
        arg for grain, start in period_starts.items() for arg in (lit(grain), start)
    ]
    periods = stack(lit(len(period_starts)), *stack_args).alias(
        "granularity", "date_start"
    )
    return daily_totals.select("*", periods).where("date_start IS NOT NULL")


def _aggregate_totals(totals: DataFrame, order_type: str, user_count: str) -> DataFrame:
    return totals.groupBy("granularity", "date_start", *DIMENSIONS).agg(
        *sums(*TOTAL_COLUMNS),
        expr(f"{user_count} AS user_count"),
        expr(f"'{order_type}' AS order_type"),
    )
