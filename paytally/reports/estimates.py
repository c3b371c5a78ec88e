"""Approximate aggregates that use small mergeable sketches to avoid shuffling every order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from paytally.functions.extra import with_issuer, with_known_card
from paytally.functions.measures import close_seconds
from paytally.functions.times import by_granularity, to_local_date, period_start
from paytally.operators.frames import union_with_tag
from paytally.periods import GRANULARITIES
from paytally.rules import DEFAULT_RULES, UNKNOWN, Rules
from paytally.sources.payments import PaymentSource

# 2^14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is roughly the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# Pre-merge card sketches in this many tasks so that no single task has to merge them all.
_MERGE_TASKS = 256


def build_daily_payer_sketches(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the exact order count and a HyperLogLog sketch of payers per client and day."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id counts as a payer.
    payer_sketch = hll_sketch_agg(xxhash64("payer_id"), _REGISTER_BITS)
    return (
        invoices.dropna(subset=["payer_id", "created_at"])
        .groupBy("client_id", to_local_date("created_at", rules.zone).alias("date"))
        .agg(count("*").alias("orders_count"), payer_sketch.alias("payers"))
    )


def estimate_payers_per_period(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct payers per client by day, week and month."""
    return (
        sketches.withColumn("granularity", explode(lit(list(GRANULARITIES))))
        .withColumn("date_start", by_granularity(period_start, "date"))
        .groupBy("granularity", "date_start", "client_id")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("user_estimate"),
        )
    )


def estimate_rolling_payers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each client's rolling order count and distinct payer estimate for each active day."""
    rolling_window = (
        Window.partitionBy("client_id")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.withColumn("day_number", unix_date("date")).select(
        "client_id",
        "date",
        F.sum("orders_count").over(rolling_window).alias(f"orders_{window_days}d"),
        hll_sketch_estimate(hll_union_agg("payers").over(rolling_window)).alias(
            f"payers_{window_days}d"
        ),
    )


def estimate_close_time_quantiles(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate p50, p95 and p99 close times per order type, week and bank."""
    orders = union_with_tag(
        "order_type",
        invoice=with_issuer(source.invoices),
        payout=with_issuer(source.payout_attempts),
    )
    week = period_start(to_local_date("created_at", rules.zone), "W")
    duration_seconds = close_seconds().cast("double")
    return (
        orders.where("created_at IS NOT NULL AND finished_at IS NOT NULL")
        .fillna(UNKNOWN, ["bank_name"])
        .groupBy("order_type", week.alias("week_start"), "bank_name")
        .agg(
            count("*").alias("finished_count"),
            percentile_approx(
                duration_seconds, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
            ).alias("found"),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p95", "found[2] AS p99"
        )
    )


def find_heavy_hitter_cards(invoices: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find cards that account for more than ``1 / one_in`` of the invoices with a known card.

    A single pass builds a frequent-items sketch with 20 counters per possible heavy hitter, which
    keeps the error below 25% of the threshold. Filtering at 75% of the threshold therefore gives
    no false negatives and excludes every card whose true count is below half the threshold.
    """
    num_counters = 20 * one_in
    partial_sketches = (
        with_known_card(invoices)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_TASKS)))
        .agg(
            expr(f"approx_top_k_accumulate(pan, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("total_orders"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (pan, orders_estimate)",
            "total_orders",
        )
    ).where(col("orders_estimate") * one_in >= 0.75 * col("total_orders"))
