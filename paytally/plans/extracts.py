"""Order-level extracts: reported orders enriched with lookup names, issuers and cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from paytally.functions.extra import ISSUER_FIELDS, with_card, with_issuer
from paytally.functions.times import to_local_date, to_local_time
from paytally.operators.frames import union_with_tag
from paytally.operators.joins import look_up
from paytally.periods import ALL_DAYS, DayRange
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource

_ENRICHMENT_COLUMNS = ("client_name", "currency", "engine", *ISSUER_FIELDS)


def get_reported_invoices(
    source: PaymentSource,
    rules: Rules = DEFAULT_RULES,
    ranges: Sequence[DayRange] = (ALL_DAYS,),
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the H2H invoices created on the given dates in ``time_zone``."""
    order_types = source.lookup("order_type_list", "order_type_id", "type_name")
    reported_types = order_types.where(
        lower("type_name").contains(rules.order_type_marker.lower())
    )
    return source.created("invoice", ranges, time_zone).join(
        reported_types, "order_type_id", "left_semi"
    )


def get_reported_payouts(
    source: PaymentSource,
    rules: Rules = DEFAULT_RULES,
    ranges: Sequence[DayRange] = (ALL_DAYS,),
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the reported clients' payout attempts created on the given dates in ``time_zone``."""
    attempts = source.created("withdraw_engine", ranges, time_zone)
    return attempts.where(col("client_id").isin(list(rules.payout_clients)))


def union_all_orders(source: PaymentSource, *columns: str) -> DataFrame:
    """Union all invoices and payout attempts, reported or not, tagged with ``order_type``."""
    return union_with_tag(
        "order_type",
        invoice=source.invoices.select(*columns),
        payout=source.payout_attempts.select(*columns),
    )


def enrich_orders(orders: DataFrame, source: PaymentSource) -> DataFrame:
    """Add the client, currency and engine names and the card issuer; null where unknown."""
    return with_lookup_names(with_issuer(orders), source)


def with_lookup_names(orders: DataFrame, source: PaymentSource) -> DataFrame:
    """Add the client, currency and engine names; null where unknown."""
    return (
        orders.join(
            source.lookup("client_list", "client_id", "client_name"),
            "client_id",
            "left",
        )
        .join(
            source.lookup("currency_list", "currency_id", "currency"),
            "currency_id",
            "left",
        )
        .join(source.lookup("engine_list", "engine_id", "engine"), "engine_id", "left")
    )


def join_known_currencies(orders: DataFrame, source: PaymentSource) -> DataFrame:
    """Add the currency name, dropping orders whose currency is not in the lookup table."""
    return orders.join(
        source.lookup("currency_list", "currency_id", "currency"), "currency_id"
    )


def with_recipient(attempts: DataFrame, source: PaymentSource) -> DataFrame:
    """Add each payout attempt's recipient card as ``pan``; null if there is no matching order."""
    recipients = source.payout_orders.selectExpr("id AS order_id", "recipient AS pan")
    return look_up(attempts, recipients, "order_id")


def payins_by_card(
    source: PaymentSource, rules: Rules, ranges: Sequence[DayRange]
) -> DataFrame:
    """Return the card table's source invoices in ``ranges``, with ``currency`` and ``pan``."""
    invoices = get_reported_invoices(source, rules, ranges, rules.card_zone)
    return with_card(join_known_currencies(invoices, source)).withColumnRenamed(
        "id", "order_id"
    )


def payouts_by_card(
    source: PaymentSource, rules: Rules, ranges: Sequence[DayRange]
) -> DataFrame:
    """Return the card table's payout attempts in ``ranges``, with ``currency`` and ``pan``."""
    attempts = get_reported_payouts(source, rules, ranges, rules.card_zone)
    return with_recipient(join_known_currencies(attempts, source), source)


def _convert_to_local_time(orders: DataFrame, time_zone: str) -> DataFrame:
    return orders.withColumns(
        {
            "created_at": to_local_time("created_at", time_zone),
            "finished_at": to_local_time("finished_at", time_zone),
            "processing_date": to_local_date("created_at", time_zone),
        }
    )


def invoice_extract(
    source: PaymentSource, days: DayRange = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reported invoices with lookup names and issuer, in the summary's time zone."""
    invoices = enrich_orders(
        get_reported_invoices(source, rules, [days], rules.zone), source
    ).selectExpr(
        "id AS order_id",
        "amount",
        "payer_id",
        "payer_ip",
        "created_at",
        "client_id",
        "status_id",
        "engine_id",
        "finished_at",
        *_ENRICHMENT_COLUMNS,
    )
    return _convert_to_local_time(invoices, rules.zone)


def payout_extract(
    source: PaymentSource, days: DayRange = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reported payout attempts with lookup names and issuer, in the summary's time zone."""
    attempts = enrich_orders(
        get_reported_payouts(source, rules, [days], rules.zone), source
    ).select(
        "id",
        "order_id",
        "amount",
        "created_at",
        "client_id",
        "status_id",
        "engine_id",
        "finished_at",
        *_ENRICHMENT_COLUMNS,
    )
    return _convert_to_local_time(attempts, rules.zone)


def card_payin_extract(
    source: PaymentSource, days: DayRange = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reported invoices in a known currency, with the paying card."""
    payins = payins_by_card(source, rules, [days]).select(
        "order_id",
        "amount",
        "payer_id",
        "created_at",
        "status_id",
        "engine_id",
        "finished_at",
        "currency",
        "pan",
    )
    return _convert_to_local_time(payins, rules.card_zone)


def card_payout_extract(
    source: PaymentSource, days: DayRange = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reported payout attempts in a known currency, with the recipient card."""
    payouts = payouts_by_card(source, rules, [days]).select(
        "id",
        "order_id",
        "amount",
        "created_at",
        "client_id",
        "status_id",
        "finished_at",
        "currency",
        "pan",
    )
    return _convert_to_local_time(payouts, rules.card_zone)


def build_card_order_extract(
    source: PaymentSource, days: DayRange = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the card payin and payout extracts, filling missing columns with null."""
    return union_with_tag(
        "order_type",
        payin=card_payin_extract(source, days, rules),
        payout=card_payout_extract(source, days, rules),
    ).select(
        "order_type",
        "id",
        "order_id",
        "amount",
        "payer_id",
        "created_at",
        "client_id",
        "status_id",
        "engine_id",
        "finished_at",
        "currency",
        "pan",
        "processing_date",
    )
