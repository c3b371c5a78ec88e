"""Entry points that run the core plans on a directory of Parquet tables or any other source."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.frames import union_with_tag
from paytally.periods import ALL_DAYS, DayRange, Slice
from paytally.plans import adhoc, archive, extracts, payers, refresh, requests
from paytally.plans.cards import card_daily
from paytally.plans.summary import payment_summary
from paytally.session import materialize
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource, Tables
from paytally.stores.layouts import CARDS, SUMMARY

ATTEMPTS_BY_STATUS = """
    SELECT client_id, currency_id, status_id,
           count(*) AS attempts,
           double(coalesce(sum(amount), 0)) AS amount_sum
    FROM {withdraw_engine}
    WHERE created_at >= :since AND array_contains(:clients, client_id)
    GROUP BY client_id, currency_id, status_id
"""


def invoice_summary_day(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate H2H invoices by day, currency, issuer, payer cluster, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("invoice", "D", days)], rules
    )


def invoice_summary_week(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate H2H invoices by week, currency, issuer, payer cluster, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("invoice", "W", days)], rules
    )


def invoice_summary_month(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate H2H invoices by month, currency, issuer, payer cluster, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("invoice", "M", days)], rules
    )


def payout_summary_day(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate reported payout attempts by day, currency, issuer, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("payout", "D", days)], rules
    )


def payout_summary_week(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate reported payout attempts by week, currency, issuer, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("payout", "W", days)], rules
    )


def payout_summary_month(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate reported payout attempts by month, currency, issuer, engine and client."""
    return payment_summary(
        PaymentSource.of(spark, tables), [Slice("payout", "M", days)], rules
    )


def card_daily_payin(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate H2H invoices by day, paying card and currency."""
    return card_daily(
        PaymentSource.of(spark, tables), [Slice("payin", "D", days)], rules
    )


def card_daily_payout(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate reported payout attempts by day, recipient card and currency."""
    return card_daily(
        PaymentSource.of(spark, tables), [Slice("payout", "D", days)], rules
    )


def enriched_invoices(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every H2H invoice with its client, currency, engine and card issuer."""
    return extracts.invoice_extract(PaymentSource.of(spark, tables), days, rules)


def enriched_payouts(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every reported payout attempt with its client, currency, engine and card issuer."""
    return extracts.payout_extract(PaymentSource.of(spark, tables), days, rules)


def card_payins(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every H2H invoice in a known currency, with its card."""
    return extracts.card_payin_extract(PaymentSource.of(spark, tables), days, rules)


def card_payouts(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every reported payout attempt in a known currency, with its recipient card."""
    return extracts.card_payout_extract(PaymentSource.of(spark, tables), days, rules)


def card_orders_union(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the union of card payins and card payouts."""
    return extracts.build_card_order_extract(
        PaymentSource.of(spark, tables), days, rules
    )


def payer_clusters(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the order count and frequency cluster of every payer with an H2H invoice."""
    return payers.compute_reported_payer_clusters(
        PaymentSource.of(spark, tables), rules
    )


def payer_cluster_drift(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return payers whose cluster changes once the change log is applied, and their stale days."""
    snapshot = PaymentSource.of(spark, tables)
    return payers.detect_cluster_drift(snapshot, snapshot.current(), rules)


def parameterized_query(
    spark: SparkSession,
    tables: Tables,
    since: datetime = datetime(2025, 3, 31, 21),
    clients: tuple[int, ...] = DEFAULT_RULES.payout_clients,
) -> DataFrame:
    """Aggregate payout attempts by client, currency and status using parameterized SQL."""
    source = PaymentSource.of(spark, tables)
    return adhoc.run_query(
        source, ATTEMPTS_BY_STATUS, {"since": since, "clients": clients}
    )


def repair_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report how each ``processing_date`` string in the payin archive is parsed."""
    raw_df = PaymentSource.of(spark, tables).table("payin_archive")
    return archive.report_date_repairs(raw_df, "processing_date")


def load_request_plan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each load request's validation result and the complete periods it would load."""
    return requests.plan_requests(PaymentSource.of(spark, tables).table("load_request"))


def date_range_scan(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the orders that each load request reads, per day."""
    source = PaymentSource.of(spark, tables)
    return requests.count_orders_per_requested_day(
        source, source.table("load_request"), rules
    )


def lookback_windows(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return watermarks and refresh lookback windows for fully loaded summary and card tables."""
    source = PaymentSource.of(spark, tables)
    lookback_counts = {
        table.name: refresh.count_lookback_rows(
            refresh.build_table_rows(table, source, table.slices(), rules), table
        )
        for table in (SUMMARY, CARDS)
    }
    return union_with_tag("table_name", **lookback_counts)


def summary_change_set(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily summary rows, of any date, that the change logs insert, update or delete."""
    snapshot = PaymentSource.of(spark, tables)
    daily_slices = SUMMARY.slices(granularities=["D"])
    old_df = refresh.build_table_rows(SUMMARY, snapshot, daily_slices, rules)
    new_df = refresh.build_table_rows(SUMMARY, snapshot.current(), daily_slices, rules)
    return refresh.compute_sync_changes(old_df, new_df, SUMMARY)


def card_change_set(
    spark: SparkSession,
    tables: Tables,
    loaded_until: date = date(2025, 8, 31),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that a patch would change in a card table loaded from the snapshots."""
    snapshot = PaymentSource.of(spark, tables)
    loaded_slices = CARDS.slices(DayRange(last=loaded_until))
    old_df = materialize(
        refresh.build_table_rows(CARDS, snapshot, loaded_slices, rules)
    )
    watermarks = old_df.groupBy(*CARDS.series).agg(F.max(CARDS.end).alias("mark"))
    lookback_slices = refresh.get_lookback_slices(watermarks)
    new_df = refresh.build_table_rows(CARDS, snapshot.current(), lookback_slices, rules)
    return refresh.compute_patch_changes(
        old_df.where(CARDS.inside(lookback_slices)), new_df, CARDS
    )
