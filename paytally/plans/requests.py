"""Validate and plan operator requests to load a date range into the summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, expr, when

from paytally.functions.parsing import repaired_date
from paytally.functions.times import (
    by_granularity,
    to_local_date,
    period_end,
    period_start,
)
from paytally.operators.frames import union_with_tag
from paytally.periods import GRANULARITIES, DayRange, Slice
from paytally.plans.extracts import get_reported_invoices, get_reported_payouts
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import SUMMARY


def _with_repaired_dates(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "first_day": repaired_date(col("date_start")),
            "last_day": repaired_date(col("date_end")),
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add repaired ``first_day`` and ``last_day`` and a ``verdict`` (``ok`` or an error code)."""
    verdict = (
        when(
            ~col("granularity").isin(*GRANULARITIES).eqNullSafe(True), "bad_granularity"
        )
        .when(
            ~col("order_type").isin(*SUMMARY.order_types).eqNullSafe(True),
            "bad_order_type",
        )
        .when(expr("first_day IS NULL OR last_day IS NULL"), "bad_date")
        .when(expr("first_day > last_day"), "empty")
        .otherwise("ok")
    )
    return _with_repaired_dates(requests).withColumn("verdict", verdict)


def plan_requests(requests: DataFrame) -> DataFrame:
    """Return each request's verdict and, if valid, its date range expanded to period boundaries."""
    is_valid = col("verdict") == "ok"
    end_exclusive = date_add(by_granularity(period_end, "last_day"), 1)
    return (
        validate_requests(requests)
        .withColumn(
            "range_start", when(is_valid, by_granularity(period_start, "first_day"))
        )
        .withColumn("range_end_exclusive", when(is_valid, end_exclusive))
        .selectExpr(
            "request_id",
            "verdict",
            "range_start",
            "range_end_exclusive",
            """CASE granularity
                WHEN 'D' THEN bigint(datediff(range_end_exclusive, range_start))
                WHEN 'W' THEN datediff(range_end_exclusive, range_start) div 7
                ELSE bigint(months_between(range_end_exclusive, range_start))
            END AS periods""",
        )
    )


def get_requested_slices(requests: DataFrame) -> list[Slice]:
    """Return the slices covered by the valid requests.

    Overlapping ranges are merged in Spark, so the number of slices collected is bounded by the
    number of calendar days rather than the number of requests.
    """
    ranges = (
        validate_requests(requests)
        .where("verdict = 'ok'")
        .groupBy(*SUMMARY.series, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    series_window = Window.partitionBy(*SUMMARY.series).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        ranges.withColumn("apart", col("first_day") > prev_max_end)
        .withColumn("run", count_if("apart").over(series_window))
        .groupBy(*SUMMARY.series, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    return [
        Slice(row.order_type, row.granularity, DayRange(row.first_day, row.last_day))
        for row in merged.collect()
    ]


def count_orders_per_requested_day(
    source: PaymentSource, requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the orders each request reads, per day in its date range.

    Daily counts are computed once, regardless of the number of requests. The range join is binned
    by month, so each request is compared only with days in the months it overlaps.
    """
    processing_date = to_local_date("created_at", rules.zone).alias("processing_date")
    daily_counts = (
        union_with_tag(
            "order_type",
            invoice=get_reported_invoices(source, rules).select(processing_date),
            payout=get_reported_payouts(source, rules).select(processing_date),
        )
        .groupBy("order_type", "processing_date")
        .agg(count("*").alias("rows_count"))
        .withColumn(
            "month", expr("year(processing_date) * 12 + month(processing_date)")
        )
    )
    month_bounds = (
        "year(first_day) * 12 + month(first_day), year(last_day) * 12 + month(last_day)"
    )
    return (
        _with_repaired_dates(requests)
        .where("first_day <= last_day")
        .withColumn("month", expr(f"explode(sequence({month_bounds}))"))
        .join(daily_counts, ["order_type", "month"])
        .where("processing_date BETWEEN first_day AND last_day")
        .select("request_id", "processing_date", "rows_count")
    )
