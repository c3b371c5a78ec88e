"""Store compact pre-aggregates for rolling up payer metrics without rescanning old invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from paytally.functions.times import to_local_date, period_start
from paytally.operators.frames import union_by_name
from paytally.periods import ALL_DAYS, DayRange, merge_ranges
from paytally.plans.extracts import get_reported_invoices
from paytally.plans.payers import filter_history_invoices, count_monthly_payer_orders
from paytally.reports.estimates import (
    build_daily_payer_sketches,
    estimate_payers_per_period,
)
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import TableLayout
from paytally.stores.periodic import ParquetStore
from paytally.stores.sizing import PartitionSizing

_MONTHLY_SIZING = PartitionSizing(dates="month")

_BATCHES_LAYOUT = TableLayout(
    name="payer_batches",
    key_schema="month date, payer_id string",
    measure_schema="orders_count bigint",
    series=(),
    start="month",
    end="month",
    order_types=("invoice",),
    granularities=("M",),
)

_SKETCHES_LAYOUT = TableLayout(
    name="payer_sketches",
    key_schema="date date, client_id bigint",
    measure_schema="orders_count bigint, payers binary",
    series=(),
    start="date",
    end="date",
    order_types=("invoice",),
    granularities=("D",),
)


class PayerBatches:
    """Payer history stored as one batch of order counts per month.

    A daily job calls ``update`` and passes ``totals`` to the summary as its history.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._store = ParquetStore(spark, path, _BATCHES_LAYOUT, _MONTHLY_SIZING)
        self._rules = rules

    def store(self, source: PaymentSource, days: DayRange = ALL_DAYS) -> None:
        """Recompute and overwrite the batch for every month that overlaps ``days``."""
        self._count(source, [days.widened("M")])

    def update(
        self, source: PaymentSource, days: DayRange = ALL_DAYS
    ) -> list[DayRange]:
        """Recompute and return the months whose payer counts differ from the stored batch.

        A late-arriving, corrected or deleted invoice can affect any month. A monthly checksum
        detects stale months from just two columns, without shuffling invoices by payer.

        Args:
            days: The months to check, for a source that no longer retains older data.
        """
        month_range = days.widened("M")
        zone = self._rules.zone
        invoices_df = filter_history_invoices(
            source.created("invoice", [month_range], zone), self._rules
        )
        month_col = period_start(to_local_date("created_at", zone), "M").alias("month")
        negated_counts_df = invoices_df.select(
            month_col, "payer_id", lit(-1).alias("orders_count")
        )
        checksum = F.sum(
            xxhash64("payer_id").cast("decimal(19,0)") * col("orders_count")
        )
        stale_months_df = (
            union_by_name(
                [
                    self._store.read(_BATCHES_LAYOUT.slices(month_range)),
                    negated_counts_df,
                ]
            )
            .groupBy("month")
            .agg(checksum.alias("checksum"))
            .where("checksum <> 0")
        )
        stale_ranges = merge_ranges(
            DayRange.period(row.month, "M") for row in stale_months_df.collect()
        )
        if stale_ranges:
            self._count(source, stale_ranges)
        return stale_ranges

    def _count(self, source: PaymentSource, month_ranges: list[DayRange]) -> None:
        invoices_df = source.created("invoice", month_ranges, self._rules.zone)
        slices = [
            slice_ for days in month_ranges for slice_ in _BATCHES_LAYOUT.slices(days)
        ]
        self._store.replace(
            count_monthly_payer_orders(invoices_df, self._rules), slices, may_empty=True
        )

    def totals(self) -> DataFrame:
        """Return each payer's ``orders_count`` and the number of ``batches`` they appear in."""
        return (
            self._store.read()
            .groupBy("payer_id")
            .agg(
                F.sum("orders_count").alias("orders_count"), count("*").alias("batches")
            )
        )


class PayerSketches:
    """Distinct-payer sketches of reported invoices per client and day, a few kilobytes each."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._store = ParquetStore(spark, path, _SKETCHES_LAYOUT, _MONTHLY_SIZING)
        self._rules = rules

    def store(self, source: PaymentSource, days: DayRange = ALL_DAYS) -> None:
        """Build sketches for the given days, overwriting any existing ones."""
        invoices_df = get_reported_invoices(
            source, self._rules, [days], self._rules.zone
        )
        sketches_df = build_daily_payer_sketches(invoices_df, self._rules)
        self._store.replace(sketches_df, _SKETCHES_LAYOUT.slices(days), may_empty=True)

    def estimates(self) -> DataFrame:
        """Estimate distinct payers per client by day, week and month using only stored sketches."""
        return estimate_payers_per_period(self._store.read())
