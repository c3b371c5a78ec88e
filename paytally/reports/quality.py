"""Data quality and reconciliation reports for the summary and card tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    when,
)

from paytally.functions.extra import with_card
from paytally.functions.times import to_local_date, to_local_time
from paytally.operators.frames import union_with_tag
from paytally.operators.joins import broadcast_if_few_rows
from paytally.operators.percentiles import exact_percentiles
from paytally.plans.extracts import (
    join_known_currencies,
    get_reported_invoices,
    get_reported_payouts,
)
from paytally.plans.payers import is_in_payer_history, compute_payer_history
from paytally.plans.summary import DIMENSIONS
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource


def count_last_second_orders(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the card orders per day that an extract with an inclusive 23:59:59 cutoff misses."""
    local_time = to_local_time("created_at", rules.card_zone).alias("moment")
    orders = union_with_tag(
        "order_type",
        payin=join_known_currencies(
            get_reported_invoices(source, rules), source
        ).select(local_time),
        payout=join_known_currencies(
            get_reported_payouts(source, rules), source
        ).select(local_time),
    )
    within_cutoff = expr(
        "moment <= cast(date AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND"
    )
    return (
        orders.withColumn("date", col("moment").cast("date"))
        .groupBy("order_type", "date")
        .agg(
            count("*").alias("whole_day_count"),
            count_if(within_cutoff).alias("closed_count"),
        )
        .withColumn("lost_count", expr("whole_day_count - closed_count"))
    )


def count_unclustered_invoices(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count reported invoices per day that have no cluster due to a missing payer or history."""
    # Invoices in the payer history always have a cluster, so only the rest need a lookup.
    # Pre-aggregate to avoid join skew: each payer, including null, has at most two rows per day.
    daily_payer_counts = (
        get_reported_invoices(source, rules)
        .groupBy(
            to_local_date("created_at", rules.zone).alias("date"),
            expr("payer_id IS NULL AS no_payer"),
            when(~is_in_payer_history(rules), col("payer_id")).alias("in_doubt"),
        )
        .count()
    )
    history = compute_payer_history(source.invoices, rules)
    known_payers = history.selectExpr("payer_id AS in_doubt", "true AS known")
    return (
        daily_payer_counts.join(known_payers, "in_doubt", "left")
        .groupBy("date")
        .agg(
            F.sum("count").alias("orders_count"),
            expr("sum(if(no_payer, count, 0)) AS no_payer_count"),
            expr("sum(if(in_doubt IS NULL OR known, 0, count)) AS no_history_count"),
        )
        .withColumn("unmatched_count", expr("no_payer_count + no_history_count"))
    )


def profile_dimension_values(daily_summary: DataFrame) -> DataFrame:
    """Return the date range and order count for each value of each summary dimension."""
    id_cols = ["order_type", "date_start", "orders_count"]
    return (
        daily_summary.unpivot(id_cols, list(DIMENSIONS), "dimension", "value")
        .groupBy("order_type", "dimension", "value")
        .agg(
            F.min("date_start").alias("first_day"),
            F.max("date_start").alias("last_day"),
            F.sum("orders_count").alias("orders_count"),
        )
    )


def reconcile_payins(source: PaymentSource, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile daily invoice counts between the summary and the card table.

    The tables use different time zones, and the card table drops orders without a currency or
    a card: ``summary_orders + zone_shift = no_currency + no_card + card_orders``.
    """
    currencies = source.lookup("currency_list", "currency_id", "currency")
    category = expr("""CASE WHEN currency IS NULL THEN 'no_currency'
            WHEN pan IS NULL THEN 'no_card' ELSE 'card_orders' END AS fate""")
    counts = (
        with_card(get_reported_invoices(source, rules))
        .join(currencies, "currency_id", "left")
        .groupBy(
            to_local_date("created_at", rules.zone).alias("summary_day"),
            to_local_date("created_at", rules.card_zone).alias("card_day"),
            category,
        )
        .count()
    )
    line_items = ("summary_orders", "no_currency", "no_card", "card_orders")
    return (
        counts.selectExpr(
            "stack(2, summary_day, 'summary_orders', card_day, fate) AS (date, line)",
            "count",
        )
        .groupBy("date")
        .agg(
            *[
                expr(f"sum(if(line = '{item}', count, 0)) AS {item}")
                for item in line_items
            ]
        )
        .selectExpr(
            "date",
            "summary_orders",
            "no_currency + no_card + card_orders - summary_orders AS zone_shift",
            *line_items[1:],
        )
    )


def fuzzy_match_payer_ids(invoices: DataFrame, listed_payers: DataFrame) -> DataFrame:
    """Suggest a likely match for each id in ``listed_payers`` that has no invoices.

    Spreadsheets can add spaces, quotes or ``.0`` to ids, change their case and drop leading zeros.
    Among the ``candidates`` with the same normalized id, the one with the most orders is suggested.
    """
    normalized_id = regexp_replace(
        lower(btrim("payer_id", lit(" \t\"'"))), r"^0+|\.0\z", ""
    )
    payer_counts = invoices.where("payer_id <> ''").groupBy("payer_id").count()
    best_matches = payer_counts.groupBy(normalized_id.alias("plain")).agg(
        count("*").alias("candidates"), expr("min((-count AS rank, payer_id)) AS best")
    )
    return (
        listed_payers.where("payer_id <> ''")
        .select("payer_id")
        .distinct()
        .join(payer_counts, "payer_id", "left_anti")
        .withColumn("plain", normalized_id)
        .join(best_matches, "plain", "left")
        .selectExpr(
            "payer_id AS listed_id",
            "coalesce(candidates, 0) AS candidates",
            "best.payer_id AS suggested_id",
            "-best.rank AS orders_count",
        )
    )


def find_amount_outliers(invoices: DataFrame, factor: int = 100) -> DataFrame:
    """Find invoices of at least ``factor`` times the median amount for their client and currency.

    A single amount in the wrong unit can dominate a daily total. The median is computed over
    positive amounts only, using the lower middle value when the count is even.
    """
    positive_invoices = invoices.where("amount > 0").selectExpr(
        "id", "amount", "(client_id, currency_id) AS account"
    )
    medians = exact_percentiles(positive_invoices, ["account"], "amount", [50])
    baselines = medians.selectExpr("account", "p50 AS usual_amount")
    return (
        positive_invoices.join(broadcast_if_few_rows(baselines), "account")
        .where(f"amount >= {factor:d} * usual_amount")
        .select("id", "account.*", "amount", "usual_amount")
    )
