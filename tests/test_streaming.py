"""Test that streaming results match batch results regardless of input order or restarts."""

import random
import uuid
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from paytally.stores import merged
from paytally.stores.sizing import PartitionSizing
from paytally.streaming import sql
from paytally.streaming.catalog import STREAMS, open_stream
from paytally.streaming.runner import run_available_now
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_datetime,
    make_payout_attempt,
    to_multiset,
    change,
    invoice,
    values,
    write_table,
    write_tables,
)

STATEMENTS = {
    "summary": sql.STREAM_SUMMARY_REFRESH,
    "cards": sql.STREAM_CARD_REFRESH,
    "landed-changes": sql.STREAM_CHANGE_INGEST,
    "stuck-invoices": sql.STREAM_STUCK_ORDERS,
    "enriched-invoices": sql.STREAM_INVOICE_ENRICHMENT,
    "payer-clusters": sql.STREAM_PAYER_CLUSTERS,
    "payer-sessions": sql.STREAM_PAYER_SESSIONS,
    "engine-health": sql.STREAM_ENGINE_HEALTH,
    "burst-alerts": sql.STREAM_CARD_BURSTS,
    "payin-payout-matches": sql.STREAM_PAYIN_PAYOUT_MATCH,
}


class StreamSourceFolder:
    """A source directory that receives a stream's input tables one file at a time."""

    def __init__(self, spark, root, name: str, **tables):
        self._open = lambda: open_stream(
            spark,
            name,
            self.folder,
            str(root / "job"),
            sizing=PartitionSizing("day", 3, 200),
        )
        self.view = f"stream_{uuid.uuid4().hex}"
        self._source = root / "source"
        self._numbers = count()
        self.folder = write_tables(self._source, without=STREAMS[name], **tables)
        self.deliver(**dict.fromkeys(STREAMS[name], []))

    def deliver(self, **tables) -> None:
        for name, rows in tables.items():
            file = self._source / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
            write_table(file, name, rows)

    def run(self):
        """Simulate a job restart, process all available input and return the output table."""
        self.job, writer = self._open()
        self.job.publish_as(self.view)
        run_available_now(writer)
        return self.job.read()


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_after_unordered_input_and_crash(
    spark, tmp_path, monkeypatch, stop_after, name
):
    monkeypatch.setattr(merged, "MAX_PIECES", 2)
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    source = StreamSourceFolder(spark, tmp_path, name, **tables)
    shuffled_tables = {
        table: rng.sample(tables[table], len(tables[table])) for table in STREAMS[name]
    }
    for batch in range(3):
        source.deliver(
            **{table: rows[batch::3] for table, rows in shuffled_tables.items()}
        )
        # Enriched invoices use Spark's built-in file sink, where stop_after cannot inject a failure.
        if batch == 2 and name != "enriched-invoices":
            with stop_after(1), pytest.raises(StreamingQueryException, match="Stopped"):
                source.run()
        result_df = source.run()
    assert_matches_sql(result_df, source.folder, STATEMENTS[name])
    assert values(spark.newSession().table(source.view), *result_df.columns) == values(
        result_df
    )


@pytest.mark.parametrize("name", ["summary", "cards"])
def test_updating_old_order_does_not_reaggregate_unchanged_orders(
    spark, tmp_path, name
):
    march_invoices = [
        invoice(n, "2025-03-10 12:00", payer_id=f"p{n}") for n in range(30)
    ]
    source = StreamSourceFolder(spark, tmp_path, name, invoice=march_invoices)
    source.run()
    pieces_before = set(source.job.totals.table.version().pieces)
    source.deliver(
        invoice_change=[change(1, "U", march_invoices[0] | {"status_id": 3})]
    )
    assert set(values(source.run(), "orders_count", "success_orders_count")) == {
        (30, 29)
    }

    table = source.job.totals.table
    assert pieces_before < set(table.version().pieces)
    delta_df = table.read(set(table.version().pieces) - pieces_before)
    assert set(values(delta_df, "orders_count", "success_orders_count")) == {(0, -1)}


def test_payer_cluster_changes_update_past_periods_despite_crashes(
    spark, tmp_path, stop_after
):
    source = StreamSourceFolder(
        spark, tmp_path, "summary", invoice=[invoice(1, "2025-03-10 12:00")]
    )
    assert values(source.run(), "cluster") == {("-",): 2}
    steps = [
        (change(1, "I", invoice(2, order_type_id=3)), "1"),
        (change(2, "I", invoice(3, order_type_id=3)), "2"),
        (change(3, "D", {"id": 2}), "1"),
    ]
    for num_commits, (change_event, cluster) in enumerate(steps, start=1):
        source.deliver(invoice_change=[change_event])
        with stop_after(num_commits), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            source.run()
        assert values(source.run(), "granularity", "cluster") == to_multiset(
            ("D", cluster), ("M", cluster)
        )


def test_late_payin_from_previous_day_flags_payout(spark, tmp_path):
    payout = {"id": 1, "recipient": "card-1"}
    source = StreamSourceFolder(
        spark, tmp_path, "payin-payout-matches", withdraw=[payout]
    )
    source.deliver(withdraw_engine=[make_payout_attempt(7, "2025-08-02 00:30")])
    assert source.run().isEmpty()
    source.deliver(
        invoice=[
            invoice(1, "2025-08-01 23:30"),
            invoice(2, "2025-08-01 23:29:59.999999"),
        ]
    )
    assert values(source.run()) == to_multiset(
        (7, "card-1", 1, parse_datetime("2025-08-01 23:30"))
    )
