"""Streaming jobs for operational monitoring of payment engines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.measures import close_seconds, has_status
from paytally.functions.times import seconds_between
from paytally.operators.changelog import is_delete, latest_changes, latest_per_key
from paytally.operators.frames import empty_frame, union_by_name
from paytally.rules import INVOICE_SUCCESS
from paytally.sources.schemas import parse_column_names
from paytally.stores.merged import MergedTable
from paytally.stores.sizing import DEFAULT_SIZING, PartitionSizing
from paytally.stores.versioned import VersionedTable
from paytally.stores.views import register_view, latest_records_sql
from paytally.streaming.runner import build_foreach_batch_writer


class EngineHealth:
    """Tracks each engine's success rate and average close time over a sliding one-hour window.

    The window slides every 15 minutes. The state store holds one row per engine and window,
    regardless of invoice volume.
    """

    KEYS = ("engine_id", "window_start")
    SCHEMA = (
        "engine_id bigint, window_start timestamp_ntz, orders_count bigint, success_rate double, "
        "avg_close_time double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        by_year = PartitionSizing(dates="year").by_date("window_start")
        self._windows = MergedTable(
            VersionedTable(spark, f"{path}/table", self.SCHEMA, by_year),
            partial(latest_per_key, keys=self.KEYS, version="orders_count"),
        )

    def follow(self, invoices: DataFrame) -> DataStreamWriter:
        avg_close_time = try_divide(F.sum("seconds").cast("double"), count("seconds"))
        windows = (
            invoices.withColumn("seconds", close_seconds())
            .groupBy("engine_id", window("created_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("orders_count"),
                (count_if(has_status(INVOICE_SUCCESS)) / count("*")).alias(
                    "success_rate"
                ),
                avg_close_time.alias("avg_close_time"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return build_foreach_batch_writer(
            windows, lambda batch_df, _: self._windows.merge(batch_df), self._path
        )

    def read(self) -> DataFrame:
        return self._windows.read()

    def publish_as(self, name: str) -> None:
        register_view(
            self._windows.table, name, latest_records_sql(self.KEYS, "orders_count")
        )


class StuckInvoices:
    """Tracks invoices that have been unfinished for more than ``timeout_seconds``.

    Age is measured in event time, against the latest ``changed_at`` seen, so replays are
    deterministic. Invoices already finished in the snapshot are not tracked, because every change
    record contains the full row.
    """

    _SHOWN = "id bigint, client_id bigint, engine_id bigint, status_id int, created_at timestamp_ntz"
    _TRACKED = f"{_SHOWN}, finished_at timestamp_ntz, change_id bigint, op string"

    def __init__(
        self,
        snapshot: DataFrame,
        path: str,
        timeout_seconds: int = 1800,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self._snapshot = snapshot
        self._path = path
        self._patience_seconds = timeout_seconds
        spark = snapshot.sparkSession
        open_table = partial(VersionedTable, spark, partitioning=sizing.by_id_range())
        self._tracked = MergedTable(
            open_table(f"{path}/tracked", self._TRACKED), latest_changes
        )
        self._open = open_table(f"{path}/open", self._SHOWN)
        self._stuck = VersionedTable(
            spark, f"{path}/table", f"{self._SHOWN}, open_seconds double"
        )

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        if self._open.version().number == 0:
            unfinished = self._snapshot.where("finished_at IS NULL")
            empty_df = empty_frame(self._snapshot.sparkSession, self._TRACKED)
            self._tracked.table.replace(union_by_name([empty_df, unfinished]))
            self._open.replace(self._tracked.read())
        projected = changes.select(*parse_column_names(self._TRACKED), "changed_at")
        return build_foreach_batch_writer(projected, self._update, self._path)

    def read(self) -> DataFrame:
        return self._stuck.read()

    def publish_as(self, name: str) -> None:
        register_view(self._stuck, name)

    def _update(self, changes: DataFrame, _: int) -> None:
        partitions = self._tracked.merge(changes).partitions
        unfinished = (
            self._tracked.read(partitions)
            .where(~is_delete())
            .where("finished_at IS NULL")
        )
        self._open.replace(unfinished, partitions)

        base = self._stuck.version()
        prev_event_time = lit(base.notes.get("clock")).cast("timestamp_ntz")
        max_event_time = changes.agg(
            greatest(F.max("changed_at"), prev_event_time).cast("string")
        ).first()[0]
        open_seconds = seconds_between(
            "created_at", lit(max_event_time).cast("timestamp_ntz")
        )
        stuck = (
            self._open.read()
            .where(open_seconds > self._patience_seconds)
            .withColumn("open_seconds", open_seconds.cast("double"))
        )
        self._stuck.publish(
            base, self._stuck.stage(stuck), base.pieces, clock=max_event_time
        )
