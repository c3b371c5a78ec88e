"""Cash flow reports for payins and payouts. All amounts are kept as exact decimals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from paytally.functions.measures import EXACT_SUCCESS_AMOUNT, has_status, total
from paytally.functions.times import to_local_date, period_start, seconds_between
from paytally.operators.frames import union_with_tag
from paytally.plans.cards import compute_card_totals
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, PAYOUT_SUCCESS, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS


def _cast_to_decimal(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: col(name).cast("decimal(38,2)") for name in columns})


def _sum_for_order_type(order_type: str, column: str) -> Column:
    return total(when(col("order_type") == order_type, col(column)))


def compute_client_flow(
    source: PaymentSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum successful payins and payouts per client, currency and day, with a running balance."""
    account_keys = ("client_id", "currency_id")
    columns = (
        *account_keys,
        to_local_date("created_at", rules.zone).alias("date"),
        "amount",
    )

    def select_successful(orders: DataFrame, success_status: int) -> DataFrame:
        return (
            orders.where(has_status(success_status))
            .where("created_at IS NOT NULL")
            .select(*columns)
        )

    flows = (
        union_with_tag(
            "order_type",
            payin=select_successful(source.invoices, INVOICE_SUCCESS),
            payout=select_successful(source.payout_attempts, PAYOUT_SUCCESS),
        )
        .groupBy(*account_keys, "date")
        .agg(
            _sum_for_order_type("payin", "amount").alias("payin_sum"),
            _sum_for_order_type("payout", "amount").alias("payout_sum"),
        )
        .withColumn("net", expr("payin_sum - payout_sum"))
        .withColumn(
            "balance",
            F.sum("net").over(Window.partitionBy(*account_keys).orderBy("date")),
        )
    )
    return _cast_to_decimal(flows, "payin_sum", "payout_sum", "net", "balance")


def compute_payer_concentration(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the concentration of revenue among payers per client, currency and month.

    ``effective_payers`` is the inverse Herfindahl index: the number of equal-sized payers that
    would give the same concentration. Only successful, positive payments with a payer are included.
    """
    month = period_start(to_local_date("created_at", rules.zone), "M").alias("month")
    return (
        invoices.where(has_status(INVOICE_SUCCESS))
        .where("amount > 0 AND payer_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("client_id", "currency_id", month, "payer_id")
        .agg(F.sum("amount").alias("paid"))
        .groupBy("client_id", "currency_id", "month")
        .agg(
            count("*").alias("payers"),
            F.sum("paid").alias("paid_amount"),
            expr("double(max(paid)) / double(sum(paid)) AS top_payer_share"),
            expr("round(pow(sum(paid), 2) / sum(pow(paid, 2)), 6) AS effective_payers"),
        )
    )


def compute_card_flow(source: PaymentSource, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum payins and payouts per card and currency for the orders in the card table."""
    flow_aggs = {
        "payin_orders": _sum_for_order_type("payin", "orders_count"),
        "payout_orders": _sum_for_order_type("payout", "orders_count"),
        "payin_amount": _sum_for_order_type("payin", "success_total"),
        "payout_amount": _sum_for_order_type("payout", "success_total"),
    }
    # Card totals have at most two rows per card and day, so a single shuffle by card also covers
    # the distinct day count.
    flows = (
        compute_card_totals(source, CARDS.slices(), rules)
        .selectExpr(
            *CARDS.keys, "orders_count", f"{EXACT_SUCCESS_AMOUNT} AS success_total"
        )
        .repartition("pan", "currency")
        .groupBy("pan", "currency")
        .agg(
            *[agg.alias(name) for name, agg in flow_aggs.items()],
            (flow_aggs["payin_amount"] - flow_aggs["payout_amount"]).alias(
                "net_amount"
            ),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count_distinct("date").alias("active_days"),
        )
    )
    return _cast_to_decimal(flows, "payin_amount", "payout_amount", "net_amount")


def classify_payout_outcomes(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify each payout order as untried, unpaid, paid or paid repeatedly.

    Orders that appear only in ``attempts`` are included, with ``known_order`` set to false.
    """
    is_paid = has_status(PAYOUT_SUCCESS)
    first_paid_at = F.min(when(is_paid, col("finished_at")))
    # Union orders with attempts to get full outer join semantics from a single aggregation shuffle.
    outcomes = (
        attempts.where("order_id IS NOT NULL")
        .unionByName(
            orders.selectExpr("id AS order_id", "true AS known"),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(
            (count("known") > 0).alias("known_order"),
            count("id").alias("attempts"),
            count_if(is_paid).alias("successes"),
            total(when(is_paid, col("amount"))).alias("paid_amount"),
            seconds_between(F.min("created_at"), first_paid_at).alias("seconds"),
        )
    )
    return _cast_to_decimal(outcomes, "paid_amount").selectExpr(
        "* EXCEPT (seconds)",
        """CASE WHEN attempts = 0 THEN 'untried' WHEN successes = 0 THEN 'unpaid'
            WHEN successes = 1 THEN 'paid' ELSE 'paid_repeatedly' END AS outcome""",
        "double(seconds) AS seconds_to_paid",
    )
