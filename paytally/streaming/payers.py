"""Streaming jobs that track payer activity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.clusters import cluster_label
from paytally.functions.measures import has_status, sums
from paytally.operators.changelog import latest_per_key
from paytally.operators.sessions import merge_sessions
from paytally.plans.payers import filter_history_invoices
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, Rules
from paytally.stores.merged import MergedTable
from paytally.stores.sizing import DEFAULT_SIZING, PartitionSizing
from paytally.stores.versioned import VersionedTable
from paytally.stores.views import register_view, latest_records_sql
from paytally.streaming.runner import build_foreach_batch_writer

# Merges sessions written by different batches. Sessions per payer are bounded by elapsed time.
_MERGE_SESSIONS_SQL = """
    SELECT payer_id, min(session_start) AS session_start, max(session_end) AS session_end,
        sum(orders_count) AS orders_count, sum(success_orders_count) AS success_orders_count
    FROM (
        SELECT *, count_if(after_pause) OVER (PARTITION BY payer_id ORDER BY session_start) AS turn
        FROM (
            SELECT *, session_start - INTERVAL {gap:d} SECONDS > max(session_end) OVER (
                PARTITION BY payer_id ORDER BY session_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_pause
            FROM stored))
    GROUP BY payer_id, turn"""


def _open_payer_table(
    spark: SparkSession, path: str, schema: str, sizing: PartitionSizing
) -> VersionedTable:
    return VersionedTable(spark, f"{path}/table", schema, sizing.by_hash("payer_id"))


class LivePayerClusters:
    """Tracks each payer's order count and cluster, with one small state store row per payer."""

    SCHEMA = (
        "payer_id string, orders_count bigint, cluster string, first_order_at timestamp_ntz, "
        "last_order_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self._path = path
        self._rules = rules
        # Counts only increase, so the row with the highest count is the latest.
        keep_latest = partial(latest_per_key, keys=["payer_id"], version="orders_count")
        self._payers = MergedTable(
            _open_payer_table(spark, path, self.SCHEMA, sizing), keep_latest
        )

    def follow(self, invoices: DataFrame) -> DataStreamWriter:
        payers = (
            filter_history_invoices(invoices, self._rules)
            .groupBy("payer_id")
            .agg(
                count("*").alias("orders_count"),
                F.min("created_at").alias("first_order_at"),
                F.max("created_at").alias("last_order_at"),
            )
            .withColumn("cluster", cluster_label("orders_count"))
        )
        return build_foreach_batch_writer(
            payers, lambda batch_df, _: self._payers.merge(batch_df), self._path
        )

    def read(self) -> DataFrame:
        return self._payers.read()

    def publish_as(self, name: str) -> None:
        register_view(
            self._payers.table, name, latest_records_sql(["payer_id"], "orders_count")
        )


class PayerSessions:
    """Sessionizes each payer's invoices, splitting on inactivity longer than ``gap_seconds``.

    Spark's session windows require a watermark and drop late data. Here a late invoice can still
    extend a session or merge two sessions.
    """

    SCHEMA = (
        "payer_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "orders_count bigint, success_orders_count bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 1800,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self._path = path
        self._gap_seconds = gap_seconds

        def merge(sessions: DataFrame) -> DataFrame:
            counts = sums("orders_count", "success_orders_count")
            return merge_sessions(sessions, ["payer_id"], gap_seconds, counts)

        self._sessions = MergedTable(
            _open_payer_table(spark, path, self.SCHEMA, sizing), merge
        )

    def follow(self, invoices: DataFrame) -> DataStreamWriter:
        single_order_sessions = invoices.dropna(
            subset=["payer_id", "created_at"]
        ).select(
            "payer_id",
            col("created_at").alias("session_start"),
            col("created_at").alias("session_end"),
            lit(1).alias("orders_count"),
            has_status(INVOICE_SUCCESS).cast("int").alias("success_orders_count"),
        )
        return build_foreach_batch_writer(
            single_order_sessions, self._sessions.merge, self._path
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def publish_as(self, name: str) -> None:
        register_view(
            self._sessions.table,
            name,
            _MERGE_SESSIONS_SQL.format(gap=self._gap_seconds),
        )
