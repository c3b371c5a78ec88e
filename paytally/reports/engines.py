"""Performance reports for payment engines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_date,
)

from paytally.functions.measures import close_seconds, has_status, sums
from paytally.functions.times import (
    date_literal,
    epoch_seconds,
    to_local_date,
    period_start,
    to_local_time,
)
from paytally.operators.percentiles import exact_percentiles
from paytally.operators.sequences import OrderedGroups
from paytally.periods import DayRange
from paytally.plans.extracts import union_all_orders
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, PAYOUT_SUCCESS, Rules
from paytally.sources.payments import PaymentSource


def compute_rolling_success_rate(
    invoices: DataFrame, lookback_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each engine's daily success rate and its rate over the preceding calendar days."""
    daily_counts = (
        invoices.where("created_at IS NOT NULL")
        .groupBy("engine_id", to_local_date("created_at", rules.zone).alias("date"))
        .agg(
            count("*").alias("orders_count"),
            count_if(has_status(INVOICE_SUCCESS)).alias("successes"),
        )
    )
    prior_window = (
        Window.partitionBy("engine_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumn("day_number", unix_date("date")).select(
        "engine_id",
        "date",
        "orders_count",
        expr("successes / orders_count AS success_rate"),
        coalesce(F.sum("orders_count").over(prior_window), lit(0)).alias(
            "prior_orders"
        ),
        (
            F.sum("successes").over(prior_window)
            / F.sum("orders_count").over(prior_window)
        ).alias("prior_success_rate"),
    )


def detect_outages(
    invoices: DataFrame,
    lookback_days: int = 28,
    z_threshold: float = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each engine's runs of days with abnormally low success rates and estimate lost orders.

    A day is flagged if its success rate is at least ``z_threshold`` standard deviations below the
    rate over the preceding ``lookback_days``. A two-proportion z-test is used to account for small
    baseline samples.
    """
    total_orders_sql = "(orders_count + prior_orders)"
    pooled_rate_sql = (
        f"((successes + prior_success_rate * prior_orders) / {total_orders_sql})"
    )
    stddev_sql = f"sqrt({pooled_rate_sql} * (1 - {pooled_rate_sql}) * orders_count * {total_orders_sql} / prior_orders)"
    outage_days = (
        compute_rolling_success_rate(invoices, lookback_days, rules)
        .selectExpr(
            "*",
            "rint(success_rate * orders_count) AS successes",
            "(prior_success_rate - success_rate) * orders_count AS shortfall",
        )
        .where(f"if(shortfall > 0, shortfall >= {z_threshold} * {stddev_sql}, false)")
    )
    row_number = F.row_number().over(Window.partitionBy("engine_id").orderBy("date"))
    return (
        outage_days.withColumn("run", date_sub("date", row_number))
        .groupBy("engine_id", "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.sum("orders_count").alias("orders_count"),
            expr("sum(successes) / sum(orders_count) AS success_rate"),
            F.round(F.sum("shortfall"), 6).alias("lost_orders"),
        )
        .drop("run")
    )


def compute_peak_concurrency(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the peak number of in-flight orders per order type, engine and day.

    An order is in flight during ``[created_at, finished_at)``, which may span midnight. Unfinished
    orders are treated as backlog rather than load and are excluded. Events are sorted only within
    each minute; net changes are then accumulated across minutes and days.
    """
    engine_keys = ["order_type", "engine_id"]

    def with_running_offset(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        offset = F.sum("net").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("net")
        return df.withColumns({"before": offset, "peak": offset + col("peak")})

    def roll_up(df: DataFrame, partition_cols: list[str], order_col: str) -> DataFrame:
        max_aggs = [F.max(name).alias(name) for name in ("peak", "at_midnight")]
        grouped = with_running_offset(df, partition_cols, order_col).groupBy(
            *partition_cols
        )
        return grouped.agg(*sums("net", "orders_count"), *max_aggs)

    deltas = (
        union_all_orders(source, "engine_id", "created_at", "finished_at")
        .where("created_at < finished_at")
        .selectExpr(
            *engine_keys, "stack(2, created_at, 1, finished_at, -1) AS (moment, net)"
        )
        .groupBy(*engine_keys, "moment")
        .agg(
            *sums("net"),
            expr("sum(net) AS peak"),
            expr("count_if(net = 1) AS orders_count"),
        )
        .withColumn("date", to_local_date("moment", rules.zone))
        .withColumn("minute", floor(epoch_seconds("moment") / 60))
        .withColumn("at_midnight", to_local_time("moment", rules.zone) == col("date"))
    )
    minute_stats = roll_up(deltas, [*engine_keys, "date", "minute"], "moment")
    daily_stats = with_running_offset(
        roll_up(minute_stats, [*engine_keys, "date"], "minute"), engine_keys, "date"
    )

    # Forward-fill the end-of-day in-flight count across days with no events.
    next_change = lead("date").over(Window.partitionBy(*engine_keys).orderBy("date"))
    return (
        daily_stats.withColumns(
            {"after": expr("before + net"), "next_change": next_change}
        )
        .withColumn(
            "day", expr("explode(sequence(date, if(after > 0, next_change - 1, date)))")
        )
        .selectExpr(
            *engine_keys,
            "day AS date",
            "if(day = date, orders_count, 0) AS orders_count",
            "if(day = date, greatest(peak, if(at_midnight, 0, before)), after) AS peak_in_flight",
        )
        .where("peak_in_flight > 0")
    )


def compute_close_time_percentiles(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return exact p50, p90 and p99 close times per order type, engine and month."""
    group_keys = ("order_type", "engine_id", "month")
    percentiles = (50, 90, 99)
    finished_orders = (
        union_all_orders(source, "engine_id", "created_at", "finished_at")
        .where("created_at IS NOT NULL AND finished_at IS NOT NULL")
        .withColumn("month", period_start(to_local_date("created_at", rules.zone), "M"))
        .withColumn("seconds", close_seconds())
    )
    return exact_percentiles(
        finished_orders, group_keys, "seconds", percentiles
    ).selectExpr(
        *group_keys,
        "size AS finished_count",
        *[f"double(p{p}) AS p{p}" for p in percentiles],
    )


def compute_daily_backlog(
    source: PaymentSource, day_range: DayRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the orders still open at the end of each day, per order type and engine.

    Each order contributes +1 on the day it opens and -1 on the day it closes. A running sum of
    these deltas gives the daily count without exploding to one row per order and day.
    """
    engine_keys = ("order_type", "engine_id")
    end_exclusive = date_add(date_literal(day_range.last), 1)
    backlog_intervals = (
        union_all_orders(source, "engine_id", "created_at", "finished_at")
        .where("created_at IS NOT NULL")
        .groupBy(
            *engine_keys,
            to_local_date("created_at", rules.zone).alias("created"),
            to_local_date("finished_at", rules.zone).alias("finished"),
        )
        .count()
        .withColumn("enters", greatest("created", date_literal(day_range.first)))
        .withColumn("leaves", least("finished", end_exclusive))
        .where("enters < leaves")
    )
    deltas = backlog_intervals.selectExpr(
        *engine_keys,
        """stack(2,
            enters, count, if(created = enters, count, 0),
            leaves, -count, 0L
        ) AS (day, step, new)""",
    )
    engine_window = Window.partitionBy(*engine_keys).orderBy("day")
    return (
        deltas.groupBy(*engine_keys, "day")
        .agg(F.sum("step").alias("step"), F.sum("new").alias("new"))
        .withColumn("open_count", F.sum("step").over(engine_window))
        .withColumn("next_step", lead("day").over(engine_window))
        .where("open_count > 0")
        .withColumn("later", expr("explode(sequence(0, datediff(next_step, day) - 1))"))
        .selectExpr(
            *engine_keys,
            "date_add(day, later) AS date",
            "open_count",
            "open_count - if(later = 0, new, 0) AS carried_count",
        )
    )


def compute_failover_rates(attempts: DataFrame) -> DataFrame:
    """Return the success rate of the next attempt after a failed payout, per engine pair."""
    valid_attempts = attempts.dropna(subset=["order_id", "created_at"]).select(
        "order_id",
        "created_at",
        "id",
        "engine_id",
        has_status(PAYOUT_SUCCESS).alias("paid"),
    )
    return (
        OrderedGroups.of(valid_attempts, ["order_id"], ["created_at", "id"])
        .with_previous(before=struct("engine_id", "paid"))
        .rows()
        .where("NOT before.paid")
        .groupBy(
            col("before.engine_id").alias("from_engine_id"),
            col("engine_id").alias("to_engine_id"),
        )
        .agg(count("*").alias("handovers"), count_if("paid").alias("rescued"))
        .withColumn("rescue_rate", expr("rescued / handovers"))
    )
