"""The card table: orders aggregated by day, card and currency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from paytally.functions.extra import with_card
from paytally.functions.measures import order_totals, published
from paytally.functions.times import to_local_date
from paytally.operators.frames import union_by_name
from paytally.periods import DayRange, Slice
from paytally.plans.extracts import (
    payins_by_card,
    payouts_by_card,
    get_reported_invoices,
)
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, PAYOUT_SUCCESS, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS

_ORDER_READERS = {"payin": payins_by_card, "payout": payouts_by_card}
_SUCCESS_STATUS_BY_TYPE = {"payin": INVOICE_SUCCESS, "payout": PAYOUT_SUCCESS}


def aggregate_daily_card_totals(
    orders: DataFrame, order_type: str, rules: Rules
) -> DataFrame:
    """Compute exact daily card totals, excluding orders with a null date, card or currency."""
    return (
        orders.where(
            "created_at IS NOT NULL AND pan IS NOT NULL AND currency IS NOT NULL"
        )
        .groupBy(
            to_local_date("created_at", rules.card_zone).alias("date"),
            "pan",
            "currency",
        )
        .agg(
            *order_totals(_SUCCESS_STATUS_BY_TYPE[order_type]),
            lit(order_type).alias("order_type")
        )
    )


def compute_card_totals(
    source: PaymentSource, slices: Sequence[Slice], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact totals per order type, day, card and currency for the given slices."""
    totals_dfs = []
    for order_type in sorted(
        {table_slice.order_type for table_slice in CARDS.checked(slices)}
        or _ORDER_READERS
    ):
        ranges = [
            table_slice.days
            for table_slice in slices
            if table_slice.order_type == order_type
        ]
        orders = _ORDER_READERS[order_type](source, rules, ranges)
        totals_dfs.append(aggregate_daily_card_totals(orders, order_type, rules))
    return union_by_name(totals_dfs)


def card_daily(
    source: PaymentSource, slices: Sequence[Slice], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unrounded card table rows for the given slices."""
    return compute_card_totals(source, slices, rules).selectExpr(
        published(*CARDS.columns)
    )


def count_orders_per_timestamp(
    source: PaymentSource, days: DayRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count reported invoices per card and timestamp. More than one is a duplicate submission."""
    return (
        with_card(get_reported_invoices(source, rules, [days], rules.card_zone))
        .groupBy("pan", "created_at")
        .agg(count("*").alias("orders_count"))
    )
