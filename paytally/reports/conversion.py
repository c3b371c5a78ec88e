"""Reports on invoice conversion, success rates and rejections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    row_number,
    struct,
)

from paytally.functions.measures import has_status, published, sums, total
from paytally.functions.times import to_local_date, period_start
from paytally.operators.joins import broadcast_if_few_rows
from paytally.operators.sessions import merge_sessions
from paytally.periods import ALL_DAYS
from paytally.plans.extracts import enrich_orders, get_reported_invoices
from paytally.plans.summary import DIMENSIONS, compute_payer_totals
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, UNKNOWN, Rules
from paytally.session import materialize
from paytally.sources.payments import PaymentSource

_CUBE_ORDER_DIMENSIONS = ("client_name", "engine", "payment_system")
_CUBE_DIMENSIONS = (*_CUBE_ORDER_DIMENSIONS, "cluster")
_CUBE_TOTALS = ("orders_count", "success_orders_count", "amount_high", "amount_low")


def build_monthly_cube(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of success rates and exact distinct payer counts per month and currency.

    Subtotals cover client, engine, payment system and cluster; null marks a rolled-up dimension.
    A standard cube with a distinct count would shuffle sixteen copies of every payer. Instead,
    each subtotal attributes a payer to exactly one of its finest-grained cells. This makes payer
    counts additive, so only the aggregated cells are replicated.
    """
    totals = compute_payer_totals(
        source, "M", [ALL_DAYS], ("currency", *_CUBE_ORDER_DIMENSIONS), rules
    )
    payer_flags = _build_distinct_payer_flags()
    payer_counts = ", ".join(
        f"count(if({name}, payer_id, NULL))" for name in sorted(payer_flags)
    )
    cells = (
        totals.withColumns(payer_flags)
        .groupBy(col("period").alias("date_start"), "currency", *_CUBE_DIMENSIONS)
        .agg(*sums(*_CUBE_TOTALS), expr(f"array({payer_counts}) AS payers"))
    )
    grouping_columns = [
        expr(f"if(bit_get(subset, {bit}) = 1, {dimension}, NULL) AS {dimension}")
        for bit, dimension in enumerate(_CUBE_DIMENSIONS)
    ]
    # A payer has only one cluster, so the flags are the same with and without that dimension.
    user_count = expr(f"sum(payers[subset % {len(payer_flags)}]) AS user_count")
    return (
        cells.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(_CUBE_DIMENSIONS) - 1})) AS subset"
        )
        .groupBy("date_start", "currency", *grouping_columns)
        .agg(*sums(*_CUBE_TOTALS), user_count)
        .selectExpr(
            "date_start",
            "currency",
            *_CUBE_DIMENSIONS,
            "orders_count",
            "success_orders_count",
            "success_orders_count / orders_count AS success_rate",
            "user_count",
            *published("amount_sum"),
        )
    )


def _build_distinct_payer_flags() -> dict[str, Column]:
    """Build columns that flag exactly one row per payer in each subtotal.

    There is one column per subset of the order dimensions, named by its bitmask. Every subset of
    three dimensions is a prefix of one of their rotations, so three sorts cover all subsets.
    """
    flags = {}
    for offset in range(len(_CUBE_ORDER_DIMENSIONS)):
        dimensions = _CUBE_ORDER_DIMENSIONS[offset:] + _CUBE_ORDER_DIMENSIONS[:offset]
        payer_window = Window.partitionBy("payer_id", "period", "currency").orderBy(
            *dimensions
        )
        bitmask = 0
        is_first_in_group = lag(dimensions[0]).over(payer_window).isNull()
        flags.setdefault("credit_0", is_first_in_group)
        for dimension in dimensions[:-1]:
            bitmask |= 1 << _CUBE_ORDER_DIMENSIONS.index(dimension)
            is_first_in_group |= lag(dimension).over(payer_window) != col(dimension)
            flags[f"credit_{bitmask}"] = is_first_in_group
    return flags | {f"credit_{len(flags)}": lit(True)}


def rank_banks_by_rejected_amount(
    source: PaymentSource, top_n: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` issuing banks by rejected amount per month, client and currency."""
    group_keys = ("month", "client_name", "currency")
    rejected = get_reported_invoices(source, rules).where(~has_status(INVOICE_SUCCESS))
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("rejected"), "bank_name")
    return (
        enrich_orders(rejected, source)
        .fillna(UNKNOWN, ["client_name", "currency", "bank_name"])
        .withColumn("month", period_start(to_local_date("created_at", rules.zone), "M"))
        .groupBy(*group_keys, "bank_name")
        .agg(count("*").alias("reject_orders"), total("amount").alias("rejected"))
        .withColumn("bank_rank", row_number().over(rank_window))
        .where(col("bank_rank") <= top_n)
        .selectExpr(
            *group_keys,
            "bank_rank",
            "bank_name",
            "reject_orders",
            "double(rejected) AS reject_amount_sum",
        )
    )


def compute_checkout_conversion(
    invoices: DataFrame, gap_seconds: int = 1800, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute conversion by client and month, counting checkouts rather than payment attempts.

    A checkout is a session of attempts by one payer to pay the same amount to the same client, with
    no gap longer than ``gap_seconds``. It is recovered if its first attempt fails and a later one
    succeeds.
    """
    session_keys = ("payer_id", "client_id", "currency_id", "amount")
    is_paid = has_status(INVOICE_SUCCESS).alias("paid")
    attempts = invoices.dropna(subset=["payer_id", "created_at"]).select(
        *session_keys,
        col("created_at").alias("session_start"),
        col("created_at").alias("session_end"),
        struct("created_at", "id", is_paid).alias("first_try"),
        lit(1).alias("tries"),
        is_paid,
    )
    session_aggs = [
        F.min("first_try").alias("first_try"),
        F.sum("tries").alias("tries"),
        F.max("paid").alias("paid"),
    ]
    month = period_start(to_local_date("session_start", rules.zone), "M")
    return (
        merge_sessions(attempts, session_keys, gap_seconds, session_aggs)
        .groupBy("client_id", month.alias("month"))
        .agg(
            count("*").alias("checkouts"),
            F.sum("tries").alias("tries"),
            count_if("first_try.paid").alias("first_try_paid"),
            expr("count_if(paid AND NOT first_try.paid) AS recovered"),
        )
        .withColumn("conversion", expr("(first_try_paid + recovered) / checkouts"))
    )


def compute_change_drivers(monthly_invoice_summary: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in success rate by dimension value.

    ``mix_effect`` comes from the change in a value's share of orders and ``rate_effect`` from the
    change in its own success rate. Within each dimension, they sum to the overall rate change. See
    Kitagawa, "Components of a Difference Between Two Rates" (1955).
    """
    count_columns = ("orders", "paid", "old_orders", "old_paid")
    id_columns = ["date_start", "orders_count", "success_orders_count"]
    segment_counts = materialize(
        monthly_invoice_summary.unpivot(
            id_columns, list(DIMENSIONS), "dimension", "value"
        )
        .selectExpr(
            "dimension",
            "value",
            f"""stack(2,
                date_start,                orders_count, success_orders_count, 0L, 0L,
                add_months(date_start, 1), 0L, 0L, orders_count, success_orders_count
            ) AS (month, {", ".join(count_columns)})""",
        )
        .groupBy("month", "dimension", "value")
        .agg(*sums(*count_columns))
    )
    monthly_totals = (
        segment_counts.groupBy("month", "dimension")
        .agg(F.sum("orders").alias("total"), F.sum("old_orders").alias("old_total"))
        .where("total > 0 AND old_total > 0")
    )
    return (
        segment_counts.join(
            broadcast_if_few_rows(monthly_totals), ["month", "dimension"]
        )
        .selectExpr(
            "month",
            "dimension",
            "value",
            "orders / total AS share",
            "old_orders / old_total AS previous_share",
            "try_divide(paid, orders) AS rate",
            "try_divide(old_paid, old_orders) AS previous_rate",
        )
        .selectExpr(
            "*",
            """(share - previous_share) * coalesce((rate + previous_rate) / 2, rate, previous_rate)
                AS mix_effect""",
            "coalesce(rate - previous_rate, 0) * (share + previous_share) / 2 AS rate_effect",
        )
    )
