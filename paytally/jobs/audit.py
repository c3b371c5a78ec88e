"""Detect and reload stale periods in the stored summary, regardless of their age.

A refresh has a lookback of about a month, but corrections can arrive later than that, and a new
order can move all of its payer's historical rows to another cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, lit, struct

from paytally.functions.clusters import cluster_label
from paytally.functions.measures import has_status, sums, total
from paytally.functions.times import by_granularity, to_local_date, period_start
from paytally.operators.changelog import get_unchanged_rows
from paytally.operators.frames import union_by_name, union_with_tag
from paytally.operators.joins import filter_by_keys
from paytally.periods import ALL_DAYS, GRANULARITIES, DayRange, Slice
from paytally.plans.extracts import (
    with_lookup_names,
    get_reported_invoices,
    get_reported_payouts,
)
from paytally.plans.payers import detect_cluster_drift, is_in_payer_history
from paytally.plans.refresh import build_table_rows, get_covering_slices
from paytally.plans.summary import build_grouping_columns
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, PAYOUT_SUCCESS, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import SUMMARY
from paytally.stores.periodic import PeriodStore

_PERIOD_KEYS = (*SUMMARY.series, "date_start")
_NAME_COLUMNS = ("currency", "engine", "client_name")
_DELTA_COLUMNS = ("missing_orders", "missing_successes", "missing_amount")


def audit_summary(
    store: PeriodStore,
    source: PaymentSource,
    rules: Rules = DEFAULT_RULES,
    days: DayRange = ALL_DAYS,
    thorough: bool = False,
) -> DataFrame:
    """Return the periods that differ from a fresh load, up to each series' last stored period.

    Two cheap checks select suspect periods without reading the JSON column: one reconciles control
    totals per currency, engine and client, and the other finds periods that the change logs may
    have affected. Only those periods are recomputed and compared row by row.

    Args:
        thorough: Compare every period. Required to detect a changed issuer, payer or closing time
            when the source is updated in place rather than through ``source.current()``.

    Returns:
        The missing orders, successes and amount for each stale period (negative for a surplus),
        and its ``stale_rows`` count.
    """
    audit_slices = [
        Slice(
            row.order_type, row.granularity, days.within(DayRange(last=row.mark))
        ).widened()
        for row in store.marks().collect()
    ]
    suspect_slices = (
        audit_slices
        if thorough
        else _find_suspect_slices(store, source, audit_slices, rules)
    )
    measures = struct(*SUMMARY.measures)
    is_mismatch = (count("*") == 1) | (F.min(measures) != F.max(measures))
    recomputed_df = build_table_rows(SUMMARY, source, suspect_slices, rules)
    return (
        union_by_name(
            [
                _with_signed_deltas(store.read(suspect_slices), "-"),
                _with_signed_deltas(recomputed_df, "+"),
            ]
        )
        .groupBy(*SUMMARY.keys)
        .agg(*sums(*_DELTA_COLUMNS), is_mismatch.alias("off"))
        .where("off")
        .groupBy(*_PERIOD_KEYS)
        .agg(*sums(*_DELTA_COLUMNS), count("*").alias("stale_rows"))
    )


def repair_summary(
    store: PeriodStore,
    source: PaymentSource,
    rules: Rules = DEFAULT_RULES,
    days: DayRange = ALL_DAYS,
    thorough: bool = False,
) -> list[Slice]:
    """Reload the periods that fail the audit and return the replaced slices."""
    return _reload_periods(
        store, source, audit_summary(store, source, rules, days, thorough), rules
    )


def repair_drift(
    store: PeriodStore,
    old_source: PaymentSource,
    new_source: PaymentSource,
    rules: Rules = DEFAULT_RULES,
) -> list[Slice]:
    """Reload only the stored periods that contain invoices from payers whose cluster changed.

    Args:
        old_source: The source as it was when the periods were stored.
    """
    drifted_payers_df = detect_cluster_drift(old_source, new_source, rules).select(
        "payer_id"
    )
    invoices_df = filter_by_keys(
        get_reported_invoices(old_source, rules).select("payer_id", "created_at"),
        [drifted_payers_df],
    )
    periods_df = _get_order_periods(
        union_with_tag("order_type", invoice=invoices_df), rules
    )
    return _reload_periods(
        store, new_source, store.read(get_covering_slices(periods_df, SUMMARY)), rules
    )


def _reload_periods(
    store: PeriodStore, source: PaymentSource, periods_df: DataFrame, rules: Rules
) -> list[Slice]:
    if stale_slices := get_covering_slices(periods_df, SUMMARY):
        store.replace(
            build_table_rows(SUMMARY, source, stale_slices, rules),
            stale_slices,
            may_empty=True,
        )
    return stale_slices


def _find_suspect_slices(
    store: PeriodStore, source: PaymentSource, audit_slices: list[Slice], rules: Rules
) -> list[Slice]:
    suspect_df = (
        union_by_name(
            [
                _with_signed_deltas(store.read(audit_slices), "-"),
                _compute_control_totals(source, audit_slices, rules),
            ]
        )
        .groupBy(*_PERIOD_KEYS, *_NAME_COLUMNS)
        .agg(*sums(*_DELTA_COLUMNS))
        .where(" OR ".join(f"{column} <> 0" for column in _DELTA_COLUMNS))
    )
    if source.snapshot is not source:
        suspect_df = union_by_name(
            [
                suspect_df,
                _get_order_periods(
                    _get_orders_affected_by_changes(source.snapshot, rules), rules
                ),
            ]
        )
    return get_covering_slices(suspect_df.where(SUMMARY.inside(audit_slices)), SUMMARY)


def _with_signed_deltas(df: DataFrame, sign: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{sign}orders_count AS missing_orders",
        f"{sign}success_orders_count AS missing_successes",
        f"{sign}cast(amount_sum AS decimal(28,2)) AS missing_amount",
    )


def _compute_control_totals(
    source: PaymentSource, audit_slices: list[Slice], rules: Rules
) -> DataFrame:
    def aggregate_daily(
        orders_df: DataFrame, id_column: str, success_status: int
    ) -> DataFrame:
        return (
            with_lookup_names(orders_df, source)
            .groupBy(*build_grouping_columns("D", _NAME_COLUMNS, rules))
            .agg(
                count(id_column).alias("missing_orders"),
                count_if(has_status(success_status)).alias("missing_successes"),
                total("amount").alias("missing_amount"),
            )
        )

    extract_args = (source, rules, [slice_.days for slice_ in audit_slices], rules.zone)
    return _explode_granularities(
        union_with_tag(
            "order_type",
            invoice=aggregate_daily(
                get_reported_invoices(*extract_args), "id", INVOICE_SUCCESS
            ),
            payout=aggregate_daily(
                get_reported_payouts(*extract_args), "order_id", PAYOUT_SUCCESS
            ),
        )
    )


def _get_orders_affected_by_changes(snapshot: PaymentSource, rules: Rules) -> DataFrame:
    """Return all versions of changed orders and all invoices of payers whose cluster may change."""

    def get_changed_versions(table_name: str, *columns: str) -> DataFrame:
        changes_df = snapshot.table(f"{table_name}_change").select("id", *columns)
        return changes_df.union(
            filter_by_keys(
                snapshot.table(table_name).select("id", *columns),
                [changes_df.select("id")],
            )
        )

    changed_df = get_changed_versions("invoice", "payer_id", "created_at")
    unchanged_df = get_unchanged_rows(
        snapshot.invoices, snapshot.table("invoice_change")
    )
    min_cluster = cluster_label("count_if(state = 'settled')")
    max_cluster = cluster_label("count(*)")
    affected_payers_df = (
        union_with_tag("state", settled=unchanged_df, changed=changed_df)
        .where(is_in_payer_history(rules))
        .groupBy("payer_id")
        .agg((min_cluster != max_cluster).alias("unsure"))
        .where("unsure")
        .select("payer_id")
    )
    affected_invoices_df = filter_by_keys(
        snapshot.invoices.select(*changed_df.columns), [affected_payers_df]
    )
    return union_with_tag(
        "order_type",
        invoice=changed_df.union(affected_invoices_df),
        payout=get_changed_versions("withdraw_engine", "created_at"),
    )


def _get_order_periods(orders_df: DataFrame, rules: Rules) -> DataFrame:
    local_date = to_local_date("created_at", rules.zone).alias("period")
    return _explode_granularities(
        orders_df.select("order_type", local_date).dropna().distinct()
    )


def _explode_granularities(daily_df: DataFrame) -> DataFrame:
    """Explode each row into day, week and month rows based on the date in ``period``."""
    exploded_df = daily_df.withColumn("granularity", explode(lit(list(GRANULARITIES))))
    return exploded_df.withColumn("date_start", by_granularity(period_start, "period"))
