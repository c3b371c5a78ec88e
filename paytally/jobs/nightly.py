"""Nightly pipeline: merge the change logs, then update both daily tables through the run date."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from paytally.functions.extra import with_extracted
from paytally.functions.times import within_days
from paytally.jobs.mirror import OrderMirror
from paytally.periods import DayRange, Slice
from paytally.plans.refresh import get_lookback_slices, build_table_rows
from paytally.rules import DEFAULT_RULES, Rules
from paytally.session import materialize_as_table, scratch_tables, run_in_parallel
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import ORDER_TABLES
from paytally.stores.periodic import PeriodStore
from paytally.stores.sizing import DEFAULT_SIZING, PartitionSizing

logger = logging.getLogger(__name__)

# Wide columns that neither daily table needs once card and issuer are extracted.
_UNREPORTED_COLUMNS = ("extra", "payer_ip")


def run_night(
    summary_store: PeriodStore,
    card_store: PeriodStore,
    source: PaymentSource,
    mirrors_path: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    sizing: PartitionSizing = DEFAULT_SIZING,
) -> None:
    """Merge changes made through ``run_date`` (UTC), then refresh and load both tables together.

    Each daily series is overwritten from a month before its last stored day through ``run_date``,
    which also catches up on missed runs. An interrupted run is safe to retry.

    Args:
        mirrors_path: Location of the order mirrors, which are created on the first run.
    """
    spark = source.spark
    mirrors = get_or_create_mirrors(source, mirrors_path, sizing)
    cutoff_filter = within_days("changed_at", [DayRange(last=run_date)], "UTC")
    pending_slices = {
        store.layout: _get_pending_slices(store, run_date)
        for store in (summary_store, card_store)
    }
    start_date = min(
        slice_.days.first for slices in pending_slices.values() for slice_ in slices
    )

    def merge_changes(name: str) -> tuple[str, DataFrame]:
        mirrors[name].merge(source.table(f"{name}_change").where(cutoff_filter))
        return name, mirrors[name].read()

    def reload_store(store: PeriodStore) -> None:
        slices = pending_slices[store.layout]
        store.replace(
            build_table_rows(store.layout, current_source, slices, rules),
            slices,
            may_empty=True,
        )
        logger.info("%s: replaced %s", store.layout.name, ", ".join(map(str, slices)))

    mirror_dfs = dict(run_in_parallel(spark, merge_changes, mirrors))
    with scratch_tables(spark):
        current_source = _with_materialized_days(
            source.replacing(**mirror_dfs), DayRange(start_date, run_date)
        )
        run_in_parallel(spark, reload_store, (summary_store, card_store))


def get_or_create_mirrors(
    source: PaymentSource, path: str, sizing: PartitionSizing = DEFAULT_SIZING
) -> dict[str, OrderMirror]:
    """Return both fact table mirrors by name, seeding any missing ones from their snapshots.

    Each order's JSON is parsed once, when it is written to the mirror.
    """

    def seed_mirror(name: str) -> tuple[str, OrderMirror]:
        mirror = OrderMirror(source.spark, f"{path}/{name}", name, sizing, parsed=True)
        mirror.seed(source.table(name))
        return name, mirror

    return dict(run_in_parallel(source.spark, seed_mirror, ORDER_TABLES))


def _with_materialized_days(source: PaymentSource, days: DayRange) -> PaymentSource:
    """Return a source with the orders in ``days`` materialized once for reuse by all readers."""

    def materialize_orders(name: str) -> tuple[str, DataFrame]:
        # A local day can start on the previous UTC day or end on the next one.
        orders_df = with_extracted(source.created(name, [days.padded(1)], "UTC"))
        return name, materialize_as_table(orders_df.drop(*_UNREPORTED_COLUMNS))

    materialized_dfs = dict(
        run_in_parallel(source.spark, materialize_orders, ORDER_TABLES)
    )

    def read_days(name: str, ranges: list[DayRange], zone: str) -> DataFrame:
        return (
            materialized_dfs[name]
            if all(map(days.covers, ranges))
            else source.created(name, ranges, zone)
        )

    return PaymentSource(source.spark, source.table, read_days)


def _get_pending_slices(store: PeriodStore, run_date: date) -> list[Slice]:
    start_dates = {
        slice_.order_type: slice_.days.first
        for slice_ in get_lookback_slices(store.marks())
        if slice_.granularity == "D"
    }
    return [
        Slice(
            order_type, "D", DayRange(start_dates.get(order_type, date.min), run_date)
        )
        for order_type in store.layout.order_types
    ]
