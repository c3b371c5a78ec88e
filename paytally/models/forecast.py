"""Forecasting of daily invoice counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    try_divide,
)

from paytally.functions.times import date_literal, to_local_date
from paytally.periods import DayRange, add_days
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import filter_by_created_date

# Half-life of the exponentially decaying weights used to fit the trend.
_HALF_LIFE_WEEKS = 4
# Pseudo-count, in orders, that shrinks a currency's weekday seasonality towards the global pattern.
_PATTERN_PRIOR = 500


def forecast_volume(
    invoices: DataFrame,
    history: DayRange,
    days_ahead: int = 14,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily invoice counts per currency after ``history``, alongside any actual counts.

    The level comes from a linear trend over weekly totals, weighted towards recent weeks, and is
    distributed across the week by weekday share. After the initial aggregation, all steps work on
    one row per currency and day.
    """
    daily_counts = _compute_daily_counts(invoices, history, days_ahead, rules.zone)
    fitted = _with_trend(_with_weekday_share(daily_counts))
    # Each week's level is centred on its middle day, three days before its last.
    level = "greatest(0, mean_count + slope * ((ahead + 3) / 7 - mean_week))"
    return fitted.where("ahead > 0").select(
        "currency_id",
        date_add(date_literal(history.last), "ahead").alias("date"),
        F.expr(f"{level} * 7 * share AS forecast_orders"),
        "actual_orders",
    )


def _compute_daily_counts(
    invoices: DataFrame, history: DayRange, days_ahead: int, timezone: str
) -> DataFrame:
    """Count invoices per currency and day over the history and forecast horizon, zero-filling gaps.

    ``ahead`` and ``week`` are offsets from the end of ``history``. ``known`` is null after it.
    """
    start_offset = (history.first - history.last).days
    date_range = DayRange(history.first, add_days(history.last, days_ahead))
    day_offset = datediff(
        to_local_date("created_at", timezone), date_literal(history.last)
    )
    return (
        filter_by_created_date(invoices, [date_range], timezone)
        .where("currency_id IS NOT NULL")
        .groupBy("currency_id", day_offset.alias("ahead"))
        .count()
        .groupBy("currency_id")
        .agg(F.expr("map_from_entries(collect_list((ahead, count))) AS counts"))
        .where("array_min(map_keys(counts)) <= 0")
        .withColumn(
            "ahead", F.expr(f"explode(sequence({start_offset}, {days_ahead:d}))")
        )
        .selectExpr(
            "currency_id",
            "ahead",
            "pmod(ahead, 7) AS weekday",
            "ceil(ahead / 7) AS week",
            "coalesce(counts[ahead], 0) AS actual_orders",
            "if(ahead <= 0, coalesce(counts[ahead], 0), NULL) AS known",
        )
    )


def _with_weekday_share(daily_counts: DataFrame) -> DataFrame:
    """Add ``share``, the fraction of the currency's weekly volume on each row's weekday."""

    def sum_orders_by(*columns: str) -> Column:
        return F.sum("evened").over(Window.partitionBy(*columns))

    def count_days_by(*columns: str) -> Column:
        return count("known").over(Window.partitionBy("currency_id", *columns))

    # Normalize for a partial week in the history, which gives some weekdays an extra occurrence.
    normalized_count = coalesce(
        try_divide(col("known") * count_days_by(), 7 * count_days_by("weekday")), lit(0)
    )
    # A full week contains every weekday once, so its weekday totals sum to the grand total.
    week_total = F.sum("weekday_total").over(Window.partitionBy("currency_id", "week"))
    grand_total = F.max("week_total").over(Window.partitionBy("currency_id"))
    prior = _PATTERN_PRIOR * (col("weekday_total") + 1) / (grand_total + 7)
    smoothed_count = sum_orders_by("currency_id", "weekday") + prior
    return (
        daily_counts.withColumn("evened", normalized_count)
        .withColumn("weekday_total", sum_orders_by("weekday"))
        .withColumn("week_total", week_total)
        .withColumn(
            "share", smoothed_count / (sum_orders_by("currency_id") + _PATTERN_PRIOR)
        )
    )


def _with_trend(daily_counts: DataFrame) -> DataFrame:
    """Add a weighted least-squares trend per currency: ``mean_week``, ``mean_count``, ``slope``."""
    window = Window.partitionBy("currency_id")
    weight = F.expr(f"if(ahead <= 0, pow(2, week / {_HALF_LIFE_WEEKS}), NULL)")

    def weighted_mean(expr: str) -> Column:
        return F.sum(weight * F.expr(expr)).over(window) / F.sum(weight).over(window)

    slope = try_divide(
        weighted_mean("(week - mean_week) * known"),
        weighted_mean("pow(week - mean_week, 2)"),
    )
    with_means = daily_counts.withColumns(
        {"mean_week": weighted_mean("week"), "mean_count": weighted_mean("known")}
    )
    return with_means.withColumn("slope", coalesce(slope, lit(0)))
