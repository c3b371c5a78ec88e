"""Streaming jobs that flag suspicious card activity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, window
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.extra import with_known_card
from paytally.functions.measures import has_status, sums
from paytally.functions.times import epoch_seconds
from paytally.operators.changelog import latest_per_key
from paytally.operators.frames import union_by_name
from paytally.plans.extracts import get_reported_invoices, with_recipient
from paytally.reports.fraud import (
    filter_successful_card_invoices,
    find_payouts_after_payins,
)
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, Rules
from paytally.session import materialize
from paytally.sources.payments import PaymentSource
from paytally.stores.merged import MergedTable
from paytally.stores.sizing import (
    DEFAULT_SIZING,
    PartitionSizing,
    get_partition_day_range,
)
from paytally.stores.versioned import VersionedTable
from paytally.stores.views import register_view, latest_records_sql
from paytally.streaming.runner import build_foreach_batch_writer

_SECONDS_PER_HOUR = 3600


class BurstAlerts:
    """Flags each card and one-minute window with at least ``min_orders`` reported invoices.

    A late order can push any past window over the threshold, so counts are kept for all windows.
    """

    KEYS = ("pan", "window_start")
    SCHEMA = "pan string, window_start timestamp_ntz, orders_count bigint, reject_count bigint"

    def __init__(
        self,
        source: PaymentSource,
        path: str,
        min_orders: int = 3,
        rules: Rules = DEFAULT_RULES,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self._source = source
        self._path = path
        self._fewest = min_orders
        self._rules = rules

        def open_table(name: str) -> VersionedTable:
            partitioning = sizing.by_date("window_start")
            return VersionedTable(
                source.spark, f"{path}/{name}", self.SCHEMA, partitioning
            )

        def sum_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*self.KEYS).agg(*sums("orders_count", "reject_count"))

        self._counts = MergedTable(open_table("counts"), sum_counts)
        keep_max_count = partial(latest_per_key, keys=self.KEYS, version="orders_count")
        self._alerts = MergedTable(open_table("table"), keep_max_count)

    def follow(self, invoices: DataFrame) -> DataStreamWriter:
        reported = get_reported_invoices(
            self._source.replacing(invoice=invoices), self._rules
        )
        orders = with_known_card(reported).select(
            "pan",
            window("created_at", "1 minute").start.alias("window_start"),
            lit(1).alias("orders_count"),
            (~has_status(INVOICE_SUCCESS)).cast("int").alias("reject_count"),
        )
        return build_foreach_batch_writer(orders, self._count, self._path)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def publish_as(self, name: str) -> None:
        register_view(
            self._alerts.table, name, latest_records_sql(self.KEYS, "orders_count")
        )

    def _count(self, orders: DataFrame, batch_id: int) -> None:
        merged = self._counts.merge(orders, batch_id)
        totals = self._counts.read(
            merged.partitions, needed=[merged.rows.select(*self.KEYS)]
        )
        self._alerts.merge(totals.where(col("orders_count") >= self._fewest))


class PayinPayoutMatches:
    """Finds payout attempts to a card that made a payin in the preceding hour.

    A stream-stream join would keep unbounded state on both sides and pair every payin of a hot card
    with every payout. Instead, both are stored in a narrow, date-partitioned event table, and each
    micro-batch scans only the hours around its own events, per card.
    """

    EVENTS = "pan string, created_at timestamp_ntz, id bigint, is_payout boolean, hour bigint"
    SCHEMA = "attempt_id bigint, pan string, payins bigint, last_payin_at timestamp_ntz"

    def __init__(
        self, source: PaymentSource, path: str, sizing: PartitionSizing = DEFAULT_SIZING
    ):
        self._source = source
        self._path = path
        open_table = partial(VersionedTable, source.spark)
        events = open_table(
            f"{path}/events", self.EVENTS, sizing.by_date("created_at"), ["hour"]
        )
        self._events = MergedTable(events, lambda df: df)
        matches = open_table(
            f"{path}/table", self.SCHEMA, sizing.by_id_range("attempt_id")
        )
        # An attempt at the edge of the scanned hours may match only some of its payins. Keeping the
        # highest count ensures that a partial result never overwrites a complete one.
        keep_max_payins = partial(latest_per_key, keys=["attempt_id"], version="payins")
        self._matches = MergedTable(matches, keep_max_payins)

    def follow(self, invoices: DataFrame, attempts: DataFrame) -> DataStreamWriter:
        payins = filter_successful_card_invoices(invoices).selectExpr(
            "id", "created_at", "pan", "false AS is_payout"
        )
        payouts = attempts.selectExpr(
            "id", "created_at", "order_id", "true AS is_payout"
        )
        orders = union_by_name([payins, payouts]).where("created_at IS NOT NULL")
        hour = floor(epoch_seconds("created_at") / _SECONDS_PER_HOUR)
        return build_foreach_batch_writer(
            orders.withColumn("hour", hour), self._match, self._path
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def publish_as(self, name: str) -> None:
        register_view(
            self._matches.table, name, latest_records_sql(["attempt_id"], "payins")
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = materialize(batch_df)
        payouts = with_recipient(orders.where("is_payout").drop("pan"), self._source)
        events = union_by_name([orders.where("NOT is_payout"), payouts]).where(
            "pan <> ''"
        )
        merged = self._events.merge(events, batch_id)

        day_ranges = [
            get_partition_day_range(name).padded(1) for name in merged.partitions
        ]
        all_partitions = {
            piece.partition for piece in self._events.table.version().pieces
        }
        partitions = [
            name
            for name in all_partitions
            if any(map(get_partition_day_range(name).overlaps, day_ranges))
        ]
        hours = merged.rows.selectExpr(
            "explode(array(hour - 1, hour, hour + 1)) AS hour"
        )
        candidate_events = self._events.read(
            partitions, needed=[hours, merged.rows.select("pan")]
        )
        self._matches.merge(
            find_payouts_after_payins(candidate_events, _SECONDS_PER_HOUR)
        )
