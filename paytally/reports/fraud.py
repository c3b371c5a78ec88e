"""Fraud signals derived from each card's event history.

Each report sorts a card's events and scans them once. Avoiding self-joins keeps the work linear
even for a hot card that accounts for a large share of all orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct

from paytally.functions.extra import with_known_card
from paytally.functions.measures import has_status
from paytally.functions.times import seconds_between
from paytally.operators.frames import union_by_name
from paytally.operators.sequences import OrderedGroups, split_by_hot_keys
from paytally.rules import INVOICE_SUCCESS
from paytally.session import materialize


def filter_successful_card_invoices(invoices: DataFrame) -> DataFrame:
    """Return successful invoices with a non-null ``created_at`` and a known card."""
    return with_known_card(
        invoices.where(has_status(INVOICE_SUCCESS)).where("created_at IS NOT NULL")
    )


def find_duplicate_charges(invoices: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find successful payments that duplicate a recent charge on the same card."""
    charge_keys = ["pan", "client_id", "currency_id", "amount"]
    paid_invoices = filter_successful_card_invoices(
        invoices.dropna(subset=charge_keys[1:])
    ).select(*charge_keys, "created_at", "id")
    return (
        OrderedGroups.of(materialize(paid_invoices), charge_keys, ["created_at", "id"])
        .with_previous(before=struct("id", "created_at"))
        .rows()
        .withColumn("gap", seconds_between("before.created_at", "created_at"))
        .where(col("gap") <= within_seconds)
        .selectExpr(
            "id",
            "before.id AS previous_id",
            "pan",
            "amount",
            "double(gap) AS gap_seconds",
        )
    )


def compute_card_velocity(invoices: DataFrame) -> DataFrame:
    """For each invoice, count its card's orders in the last 1h and 24h and rejects in the last 24h.

    Windows include all orders with the same timestamp and exclude those exactly 1h or 24h old.
    """
    rejected_flag = (~has_status(INVOICE_SUCCESS)).cast("int").alias("rejected")
    card_invoices = with_known_card(invoices.where("created_at IS NOT NULL"))
    orders = materialize(card_invoices.select("id", "pan", "created_at", rejected_flag))
    regular_orders, hot_key_orders = split_by_hot_keys(orders, ["pan"])
    velocity = _compute_velocity_from_running_totals(regular_orders)
    return (
        velocity
        if hot_key_orders is None
        else velocity.unionByName(_compute_velocity_with_sweep_line(hot_key_orders))
    )


def _compute_velocity_from_running_totals(orders: DataFrame) -> DataFrame:
    """Compute velocity as the difference of two running totals.

    This avoids a sliding window frame, which would be re-aggregated for every row.
    """

    def running_sum_sql(value_sql: str, upper_bound: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
        return f"coalesce(sum({value_sql}) OVER (PARTITION BY pan ORDER BY created_at {frame}), 0)"

    def rolling_sum_sql(value_sql: str, hours: int) -> str:
        expired_sum_sql = running_sum_sql(
            value_sql, f"INTERVAL {hours} HOURS PRECEDING"
        )
        return f"{running_sum_sql(value_sql, 'CURRENT ROW')} - {expired_sum_sql}"

    return orders.selectExpr(
        "id",
        "pan",
        f"{rolling_sum_sql('1', 1)} AS orders_1h",
        f"{rolling_sum_sql('1', 24)} AS orders_24h",
        f"{rolling_sum_sql('rejected', 24)} AS rejects_24h",
    )


def _compute_velocity_with_sweep_line(orders: DataFrame) -> DataFrame:
    """Compute velocity with a sweep line, so a card's timeline can be partitioned at any point.

    The trade-off is four events per order. Counts are incremented when an order is created,
    decremented when it leaves each window, and read after all updates at the same timestamp.
    """
    events = orders.selectExpr(
        "id",
        "pan",
        """stack(4,
            created_at,                     false,  1,  1,  rejected,
            created_at + INTERVAL 1 HOUR,   false, -1,  0,  0,
            created_at + INTERVAL 24 HOURS, false,  0, -1, -rejected,
            created_at,                     true,   0,  0,  0
        ) AS (moment, is_reading, hour_step, day_step, reject_step)""",
    )
    return (
        OrderedGroups.of(events, ["pan"], ["moment", "is_reading", "id"])
        .with_running_sums(
            orders_1h=col("hour_step"),
            orders_24h=col("day_step"),
            rejects_24h=col("reject_step"),
        )
        .rows()
        .where("is_reading")
        .select("id", "pan", "orders_1h", "orders_24h", "rejects_24h")
    )


def detect_card_testing(invoices: DataFrame, min_failed_cards: int = 3) -> DataFrame:
    """Find IP addresses with several failed cards in one UTC day, a sign of stolen-card testing.

    A card counts as failed if none of its invoices from that IP address succeeded that day.
    """
    invoices_with_ip = invoices.where(
        "created_at IS NOT NULL AND payer_ip NOT IN ('', 'unknown')"
    )
    return (
        with_known_card(invoices_with_ip)
        .groupBy("payer_ip", expr("date(created_at) AS date"), "pan")
        .agg(
            count("*").alias("tries"),
            bool_or(has_status(INVOICE_SUCCESS)).alias("paid"),
        )
        .groupBy("payer_ip", "date")
        .agg(
            F.sum("tries").alias("orders_count"),
            count("*").alias("cards"),
            expr("count_if(NOT paid) AS failed_cards"),
        )
        .where(col("failed_cards") >= min_failed_cards)
    )


def join_latest_payin(attempts: DataFrame, invoices: DataFrame) -> DataFrame:
    """As-of join each payout attempt to the latest successful payin on the same card.

    ``attempts`` must have a ``pan`` column. Payins at the attempt's exact timestamp are included,
    and ties are broken by the highest id. Unmatched attempts are kept with null payin columns.
    """
    payins = filter_successful_card_invoices(invoices).selectExpr(
        "pan", "created_at", "false AS is_payout", "id", "payer_id"
    )
    payouts = attempts.selectExpr("pan", "created_at", "true AS is_payout", "id")
    # Attempts with a null timestamp or pan stay unmatched: null timestamps sort before every
    # payin, and no payin has a null pan.
    timeline = materialize(union_by_name([payins, payouts]))
    return (
        OrderedGroups.of(timeline, ["pan"], ["created_at", "is_payout", "id"])
        .with_previous(
            payin=expr("if(is_payout, NULL, struct(id, payer_id, created_at))")
        )
        .rows()
        .where("is_payout")
        .withColumn(
            "gap_seconds",
            seconds_between("payin.created_at", "created_at").cast("double"),
        )
        .selectExpr(
            "id AS attempt_id",
            "pan",
            "payin.id AS invoice_id",
            "payin.payer_id",
            "gap_seconds",
        )
    )


def find_payouts_after_payins(
    events: DataFrame, within_seconds: int = 3600
) -> DataFrame:
    """Find payout attempts made at most ``within_seconds`` after a payin on the same card.

    ``events`` must have non-null ``pan``, ``created_at``, ``id`` and ``is_payout`` columns.
    """
    # Timestamp ties sort as payins, then payouts, then payin expiries, so both bounds are inclusive.
    timeline = events.selectExpr(
        "pan",
        "id",
        "is_payout",
        f"""stack(2,
            created_at,                                        int(is_payout), int(NOT is_payout),
            created_at + INTERVAL {within_seconds:d} SECONDS,  2,              -1
        ) AS (created_at, turn, step)""",
    ).where("NOT (is_payout AND turn = 2)")
    return (
        OrderedGroups.of(timeline, ["pan"], ["created_at", "turn", "id"])
        .with_running_sums(payins=col("step"))
        .with_previous(last_payin_at=expr("if(step = 1, created_at, NULL)"))
        .rows()
        .where("is_payout AND payins > 0")
        .selectExpr("id AS attempt_id", "pan", "payins", "last_payin_at")
    )
