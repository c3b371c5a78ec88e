"""Payer history: order counts per payer and the frequency clusters derived from them."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    expr,
    lit,
)

from paytally.functions.clusters import cluster_label
from paytally.functions.times import (
    to_local_date,
    period_start,
    timestamp_literal,
    within_days,
)
from paytally.operators.frames import union_with_tag
from paytally.plans.extracts import get_reported_invoices
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource, filter_by_created_date


def is_in_payer_history(rules: Rules) -> Column:
    """Return whether an invoice counts towards its payer's cluster, regardless of type or status."""
    return col("payer_id").isNotNull() & within_days(
        "created_at", [rules.history], rules.zone
    )


def filter_history_invoices(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the invoices that satisfy ``is_in_payer_history``."""
    return filter_by_created_date(invoices, [rules.history], rules.zone).where(
        "payer_id IS NOT NULL"
    )


def compute_payer_history(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``payer_id`` and ``orders_count`` for payers with an invoice in the history period."""
    history_invoices = filter_history_invoices(invoices, rules)
    return history_invoices.groupBy("payer_id").agg(count("*").alias("orders_count"))


def count_monthly_payer_orders(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``compute_payer_history`` counts per ``month``, the first day of a calendar month."""
    month = period_start(to_local_date("created_at", rules.zone), "M").alias("month")
    history_invoices = filter_history_invoices(invoices, rules)
    return history_invoices.groupBy(month, "payer_id").agg(
        count("*").alias("orders_count")
    )


def compute_reported_payer_clusters(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the order count and cluster of every payer with a reported invoice."""
    # Union both sets of invoices instead of joining, so the aggregation is the only shuffle.
    invoices = union_with_tag(
        "role",
        reported=get_reported_invoices(source, rules).select("payer_id").dropna(),
        counted=filter_history_invoices(source.invoices, rules).select("payer_id"),
    )
    return (
        invoices.groupBy("payer_id")
        .agg(
            expr("count_if(role = 'counted') AS orders_count"),
            expr("any(role = 'reported') AS reported"),
        )
        .where("reported")
        .select(
            "payer_id", "orders_count", cluster_label("orders_count").alias("cluster")
        )
    )


def count_listed_payer_orders(
    invoices: DataFrame, listed_payers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the invoices that ``listed_payers`` created strictly after the history period began.

    Invoices are aggregated before the join, so a high-volume payer is one row and causes no skew.
    """
    local_start = timestamp_literal(datetime.combine(rules.history.first, time.min))
    utc_start = convert_timezone(lit(rules.zone), lit("UTC"), local_start)
    order_counts = compute_payer_history(
        invoices.where(col("created_at") > utc_start), rules
    )
    return order_counts.join(listed_payers, "payer_id", "left_semi")


def detect_cluster_drift(
    old_source: PaymentSource, new_source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return payers whose cluster changed, with the number of stale summary days and the earliest.

    The cluster is part of the summary's key, so one new order can invalidate all of a payer's
    historical rows.
    """
    day = to_local_date("created_at", rules.zone).alias("day")
    invoices = union_with_tag(
        "role",
        old=filter_history_invoices(old_source.invoices, rules).select("payer_id"),
        new=filter_history_invoices(new_source.invoices, rules).select("payer_id"),
        reported=get_reported_invoices(old_source, rules)
        .select("payer_id", day)
        .dropna(subset="payer_id"),
    )
    return (
        invoices.groupBy("payer_id")
        .agg(
            expr("count_if(role = 'old') AS old_count"),
            expr("count_if(role = 'new') AS new_count"),
            cluster_label("count_if(role = 'old')").alias("old_cluster"),
            cluster_label("count_if(role = 'new')").alias("new_cluster"),
            count_distinct("day").alias("stale_days"),
            F.min("day").alias("first_stale_day"),
        )
        .where("old_cluster <> new_cluster")
    )
