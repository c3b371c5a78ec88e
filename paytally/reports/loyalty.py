"""Payer retention and repeat-order reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    datediff,
    desc,
    expr,
    get,
    lit,
    product,
    sort_array,
)

from paytally.functions.clusters import cluster_label
from paytally.functions.times import date_literal, to_local_date, period_start
from paytally.operators.frames import union_by_name
from paytally.operators.sequences import OrderedGroups
from paytally.plans.payers import is_in_payer_history
from paytally.rules import DEFAULT_RULES, Rules


def compute_cohort_retention(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly retention per client, grouping payers into cohorts by first order week."""
    cohort_keys = ("client_id", "cohort_week")
    week = period_start(to_local_date("created_at", rules.zone), "W")
    # The collected set is bounded by the number of calendar weeks, regardless of order volume.
    payer_weeks = (
        invoices.dropna(subset=["payer_id", "created_at"])
        .groupBy("client_id", "payer_id")
        .agg(collect_set(week).alias("weeks"))
    )
    return (
        payer_weeks.selectExpr("client_id", "array_min(weeks) AS cohort_week", "weeks")
        .selectExpr(*cohort_keys, "explode(weeks) AS week")
        .groupBy(
            *cohort_keys, expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_payers"))
        .withColumn(
            "cohort_size", F.max("active_payers").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", expr("active_payers / cohort_size"))
    )


def compute_cluster_at_order(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each invoice's per-payer sequence number and the payer's point-in-time cluster.

    Unlike the cluster in the summary, this one does not change when the payer orders again.
    """
    orders = invoices.select("id", "payer_id", "created_at")
    in_history = is_in_payer_history(rules)
    numbered_orders = (
        OrderedGroups.of(orders.where(in_history), ["payer_id"], ["created_at", "id"])
        .with_running_sums(order_number=lit(1))
        .rows()
    )
    return union_by_name([numbered_orders, orders.where(~in_history)]).select(
        "id", "payer_id", "order_number", cluster_label("order_number").alias("cluster")
    )


def count_cluster_transitions(monthly_counts: DataFrame) -> DataFrame:
    """Count payers per month and cluster transition, based on their monthly ``orders_count``."""
    cumulative_orders = F.sum("orders_count").over(
        Window.partitionBy("payer_id").orderBy("month")
    )
    return (
        monthly_counts.withColumn("so_far", cumulative_orders)
        .groupBy(
            "month",
            cluster_label("so_far - orders_count").alias("from_cluster"),
            cluster_label("so_far").alias("to_cluster"),
        )
        .agg(count("*").alias("payers"), F.sum("orders_count").alias("orders_count"))
    )


def compute_repeat_curve(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the share of each client's payers who return within N days of their first order.

    Recent payers have had little time to return, so a simple ratio would be biased low. Payers who
    have not returned are right-censored at the last date in the data, following Kaplan and Meier,
    "Nonparametric Estimation from Incomplete Observations" (1958).
    """
    day = to_local_date("created_at", rules.zone).alias("day")
    orders = invoices.dropna(subset=["payer_id", "created_at"]).select(
        "client_id", "payer_id", day
    )
    last_day = orders.agg(F.max("day")).first()[0] or date.min
    # The collected set is bounded by the number of calendar days, regardless of order volume.
    duration_counts = (
        orders.groupBy("client_id", "payer_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .select(
            "client_id", get("days", 0).alias("first"), get("days", 1).alias("second")
        )
        .withColumn(
            "days", datediff(coalesce("second", date_literal(last_day)), "first")
        )
        .groupBy("client_id", "days")
        .agg(count("*").alias("leaving"), count("second").alias("returning"))
    )
    client_window = Window.partitionBy("client_id")
    survival_probability = product(expr("1 - returning / waiting")).over(
        client_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("leaving").over(client_window.orderBy(desc("days")))
        )
        .where("returning > 0")
        .withColumn("returned_share", F.round(1 - survival_probability, 9))
        .selectExpr(
            "client_id",
            "days",
            "waiting AS waiting_payers",
            "returning AS returning_payers",
            "returned_share",
        )
    )
