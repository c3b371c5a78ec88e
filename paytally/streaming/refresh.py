"""Incremental maintenance of the summary and card tables from the change logs.

Both tables store exact, additive totals. Each micro-batch determines which order versions it
retracts and inserts, and appends the resulting deltas. Unchanged orders are not re-aggregated, and
a group is dropped once all of its totals return to zero.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.clusters import cluster_label
from paytally.functions.measures import (
    TOTAL_COLUMNS,
    order_totals,
    published,
    round_measures,
    sums,
    total,
)
from paytally.functions.times import (
    any_of,
    by_granularity,
    to_local_date,
    period_end,
    period_start,
)
from paytally.jobs.mirror import OrderMirror
from paytally.operators.frames import union_by_name, union_with_tag
from paytally.operators.joins import SHUFFLE_KEY, attach, split_by_key_filter
from paytally.periods import ALL_DAYS
from paytally.plans import extracts
from paytally.plans.payers import filter_history_invoices
from paytally.plans.summary import ORDER_DIMENSIONS, build_grouping_columns
from paytally.rules import (
    DEFAULT_RULES,
    INVOICE_SUCCESS,
    PAYOUT_SUCCESS,
    UNKNOWN,
    Rules,
)
from paytally.session import materialize_as_table
from paytally.sources.files import Folder
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import ORDER_TABLES, parse_column_names
from paytally.stores.layouts import CARDS, SUMMARY, TableLayout
from paytally.stores.merged import MergedTable
from paytally.stores.sizing import DEFAULT_SIZING, Partitioning, PartitionSizing
from paytally.stores.versioned import VersionedTable
from paytally.stores.views import register_view
from paytally.streaming.runner import build_foreach_batch_writer

# A group exists as long as it has rows, even if none of them counts as an order.
_SUM_COLUMNS = ("rows_count", *TOTAL_COLUMNS)
_PAYER_DAY_KEYS = ("payer_id", "period", *ORDER_DIMENSIONS)


class LiveTable(ABC):
    """Applies both change logs so that the table always matches a full load of the current rows."""

    layout: TableLayout
    sums: tuple[str, ...] = _SUM_COLUMNS

    def __init__(
        self,
        snapshot: PaymentSource,
        path: str,
        rules: Rules = DEFAULT_RULES,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self._snapshot = snapshot
        self._path = path
        self._rules = rules
        self._orders = {
            name: OrderMirror(
                snapshot.spark, f"{path}/{name}", name, sizing, extracted=True
            )
            for name in ORDER_TABLES
        }
        by_period = sizing.by_date(self.layout.start, within=self.layout.series)
        self.totals = self._summed_table(
            "table", self.layout.key_schema, self.sums, by_period
        )

    def follow(
        self, invoice_changes: DataFrame, attempt_changes: DataFrame
    ) -> DataStreamWriter:
        """Return a writer for both change streams, loading the snapshots on the first run."""
        state_dir = Folder(self._snapshot.spark, self._path)
        if not state_dir.has("snapshots_loaded"):
            inserts = {}
            for name, mirror in self._orders.items():
                mirror.seed(self._snapshot.table(name))
                inserts[name] = mirror.read().withColumn("sign", lit(1))
            self._absorb(self._snapshot.replacing(**inserts), batch_id=-1)
            state_dir.create_text("snapshots_loaded", "")
        # Union both logs into one stream so that the table has a single writer.
        changes = union_with_tag(
            "log", invoice=invoice_changes, withdraw_engine=attempt_changes
        )
        return build_foreach_batch_writer(changes, self._apply, self._path)

    def read(self) -> DataFrame:
        columns = self.layout.columns
        return (
            self.totals.read()
            .selectExpr(published(*columns))
            .selectExpr(round_measures(*columns))
        )

    def publish_as(self, name: str) -> None:
        columns = self.layout.columns
        keys = ", ".join(self.layout.keys)
        sum_exprs = ", ".join(f"sum({column}) AS {column}" for column in self.sums)
        totals_sql = f"SELECT {keys}, {sum_exprs} FROM stored GROUP BY {keys}"
        unrounded_sql = f"SELECT {', '.join(published(*columns))} FROM ({totals_sql}) WHERE rows_count > 0"
        register_view(
            self.totals.table,
            name,
            f"SELECT {', '.join(round_measures(*columns))} FROM ({unrounded_sql})",
        )

    @abstractmethod
    def _absorb(self, signed_source: PaymentSource, batch_id: int) -> None:
        """Idempotently add orders with ``sign`` 1 to the totals and subtract those with -1."""

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        mirrors = self._orders.items()
        staged = {
            name: mirror.stage(batch_df.where(col("log") == name))
            for name, mirror in mirrors
        }
        signed_orders = {
            name: materialize_as_table(mirror.effect(staged[name]))
            for name, mirror in mirrors
        }
        self._absorb(self._snapshot.replacing(**signed_orders), batch_id)
        # Commit the mirrors last so that an interrupted batch produces the same deltas on replay.
        for name, mirror in mirrors:
            mirror.publish(staged[name])

    def _summed_table(
        self,
        name: str,
        key_schema: str,
        columns: Sequence[str],
        partitioning: Partitioning,
    ) -> MergedTable:
        schema = ", ".join([key_schema, *[f"{column} bigint" for column in columns]])
        table = VersionedTable(
            self._snapshot.spark, f"{self._path}/{name}", schema, partitioning
        )
        return MergedTable(
            table,
            partial(_sum_deltas, keys=parse_column_names(key_schema), columns=columns),
        )


class LiveCards(LiveTable):
    """Incrementally maintains the card table."""

    layout = CARDS

    def _absorb(self, signed_source: PaymentSource, batch_id: int) -> None:
        keys = [
            to_local_date("created_at", self._rules.card_zone).alias("date"),
            "pan",
            "currency",
        ]
        extract_args = (signed_source, self._rules, [ALL_DAYS])
        deltas = union_with_tag(
            "order_type",
            payin=_compute_group_deltas(
                extracts.payins_by_card(*extract_args), keys, INVOICE_SUCCESS
            ),
            payout=_compute_group_deltas(
                extracts.payouts_by_card(*extract_args), keys, PAYOUT_SUCCESS
            ),
        )
        self.totals.merge(deltas.dropna(subset=CARDS.keys), batch_id, folded=True)


class LiveSummary(LiveTable):
    """Incrementally maintains the summary at the given granularities.

    Distinct payer counts and clusters are not additive, so the job also stores each payer's order
    count and their totals by day and dimensions. Each micro-batch retracts the affected payers'
    previous contribution to the summary and adds their updated contribution.
    """

    layout = SUMMARY
    sums = (*_SUM_COLUMNS, "user_count")

    def __init__(
        self,
        snapshot: PaymentSource,
        path: str,
        rules: Rules = DEFAULT_RULES,
        sizing: PartitionSizing = DEFAULT_SIZING,
        granularities: Sequence[str] = ("D", "M"),
    ):
        super().__init__(snapshot, path, rules, sizing)
        slices = SUMMARY.slices(granularities=granularities)
        self._granularities = sorted(
            {table_slice.granularity for table_slice in slices}
        )
        by_payer = sizing.by_hash("payer_id")
        key_schema = ", ".join(
            f"{key} {'date' if key == 'period' else 'string'}"
            for key in _PAYER_DAY_KEYS
        )
        self._payer_days = self._summed_table(
            "payer_days", key_schema, _SUM_COLUMNS, by_payer
        )
        self._history = self._summed_table(
            "history", "payer_id string", ["history"], by_payer
        )

    def _absorb(self, signed_source: PaymentSource, batch_id: int) -> None:
        keys = build_grouping_columns("D", ORDER_DIMENSIONS, self._rules)
        invoices = extracts.enrich_orders(
            extracts.get_reported_invoices(signed_source, self._rules), signed_source
        )
        attempts = extracts.enrich_orders(
            extracts.get_reported_payouts(signed_source, self._rules), signed_source
        )
        invoices = invoices.withColumnRenamed("id", "order_id")
        daily_deltas = materialize_as_table(
            union_with_tag(
                "order_type",
                invoice=_compute_group_deltas(
                    invoices, ["payer_id", *keys], INVOICE_SUCCESS
                ),
                payout=_compute_group_deltas(attempts, keys, PAYOUT_SUCCESS),
            )
        )
        payer_deltas = daily_deltas.where("payer_id IS NOT NULL")
        history_deltas = filter_history_invoices(
            signed_source.invoices, self._rules
        ).selectExpr("payer_id", "sign AS history")

        anonymous = daily_deltas.where("payer_id IS NULL").withColumn(
            "cluster", lit(UNKNOWN)
        )
        deltas = union_by_name(
            [
                self._in_periods(anonymous),
                self._moved_shares(payer_deltas, history_deltas),
            ]
        )
        # Update the summary first, while the payer tables still hold their pre-batch state.
        self.totals.merge(deltas, batch_id)
        self._payer_days.merge(payer_deltas, batch_id, folded=True)
        self._history.merge(history_deltas, batch_id)

    def _moved_shares(
        self, payer_deltas: DataFrame, history_deltas: DataFrame
    ) -> DataFrame:
        """Return the affected payers' updated contribution to the summary minus their previous one.

        The key filters may return false positives. Those rows are the same before and after, so
        they cancel out.
        """
        clusters = materialize_as_table(self._clusters(payer_deltas, history_deltas))
        stored = self._payer_days.table.read()
        reclustered, remaining = split_by_key_filter(
            stored, clusters.where("before <> after").select("payer_id")
        )
        matched, _ = split_by_key_filter(
            remaining, payer_deltas.select("payer_id", *ORDER_DIMENSIONS)
        )
        payer_days = union_with_tag(
            "origin", stored=reclustered.union(matched), batch=payer_deltas
        )
        projected = payer_days.select("origin", *_PAYER_DAY_KEYS, *_SUM_COLUMNS)
        # Shuffle the daily rows once, before exploding them by sign and granularity.
        joined = attach(
            projected, clusters, "payer_id", "weight", together=ORDER_DIMENSIONS
        )
        signs = expr("explode(if(origin = 'stored', array(-1, 1), array(1)))")
        clustered = joined.withColumn("sign", signs).withColumns(
            {
                "cluster": expr("if(sign < 0, before, after)"),
                "order_type": lit("invoice"),
            }
        )
        per_payer = (
            self._in_periods(clustered)
            .groupBy(SHUFFLE_KEY, *SUMMARY.keys, "payer_id", "sign")
            .agg(*sums(*_SUM_COLUMNS))
            .withColumn("user_count", expr("bigint(rows_count > 0)"))
        )
        return _apply_sign(per_payer, self.sums)

    def _clusters(
        self, payer_deltas: DataFrame, history_deltas: DataFrame
    ) -> DataFrame:
        """Return affected payers' ``before`` and ``after`` clusters and estimated order counts."""
        count_deltas = history_deltas.withColumnRenamed("history", "growth")
        changes = union_by_name([count_deltas, payer_deltas.select("payer_id")])
        stored_counts, _ = split_by_key_filter(
            self._history.table.read(), changes.select("payer_id")
        )
        return (
            union_by_name([stored_counts, changes])
            .fillna(0)
            .groupBy("payer_id")
            .agg(
                cluster_label("sum(history)").alias("before"),
                cluster_label("sum(history + growth)").alias("after"),
                expr("sum(history) + count(*) AS weight"),
            )
        )

    def _in_periods(self, daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.withColumn("granularity", explode(lit(self._granularities)))
            .withColumn("date_start", by_granularity(period_start, "period"))
            .withColumn("date_end", by_granularity(period_end, "period"))
        )


def _compute_group_deltas(
    orders: DataFrame, keys: Sequence[Column | str], success_status: int
) -> DataFrame:
    """Aggregate signed orders into one delta per group, dropping groups with no net change."""
    totals = [total("sign").alias("rows_count"), *order_totals(success_status, "sign")]
    return _filter_nonzero_rows(orders.groupBy(*keys).agg(*totals), _SUM_COLUMNS)


def _apply_sign(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: col(name) * col("sign") for name in columns}).drop(
        "sign"
    )


def _sum_deltas(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    summed = rows.groupBy(*keys).agg(*[total(name).alias(name) for name in columns])
    return _filter_nonzero_rows(summed, columns)


def _filter_nonzero_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.where(any_of(f"{name} <> 0" for name in columns))
