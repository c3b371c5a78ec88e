import shlex

import pytest

from paytally.cli import main
from paytally.jobs.lake import CORE_TABLES
from paytally.jobs.mirror import OrderMirror
from paytally.jobs.rollups import PayerBatches
from paytally.sources.csv_files import CsvExport
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import DatabaseStore, ParquetStore
from paytally.streaming.payers import LivePayerClusters
from tests.support import (
    make_payout_attempt,
    to_multiset,
    change,
    invoice,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``{in}`` to a small source and ``{out}`` to a temp dir."""
    source_dir = write_tables(
        tmp_path / "source",
        invoice=[invoice(1), invoice(2, "2025-08-02 12:00")],
        invoice_change=[change(1, "D", {"id": 2})],
        withdraw_engine=[
            make_payout_attempt(1),
            make_payout_attempt(2, client_id=7, amount=70),
        ],
        withdraw=[{"id": 1, "recipient": "card-9"}],
        load_request=[{"request_id": 1}],
    )
    return lambda command: main(
        shlex.split(command.format_map({"in": source_dir, "out": tmp_path}))
    )


def test_load_delete_and_export_summary(spark, run, tmp_path):
    run(
        "summary --source {in} --table {out}/t --days 2025-08-01 2025-08-31 --payout-clients 7"
    )
    run(
        "delete summary --table {out}/t --days 2025-08-02 2025-08-31 --order-type invoice"
    )
    run("export summary --table {out}/t --to {out}/csv")
    exported_df = CsvExport(spark, f"{tmp_path}/csv").read(SUMMARY.schema)
    assert values(
        exported_df, "granularity", "order_type", "amount_sum"
    ) == to_multiset(
        ("D", "invoice", 10),
        ("M", "invoice", 20),
        ("D", "payout", 70),
        ("M", "payout", 70),
    )


def test_scheduled_load_persists_payer_batches(spark, run, tmp_path):
    location_args = "--source {in} --table {out}/t --payer-batches {out}/b"
    run(f"scheduled summary --today 2025-08-02 {location_args}")
    assert values(PayerBatches(spark, f"{tmp_path}/b").totals()) == to_multiset(
        ("p1", 2, 1)
    )
    assert values(
        ParquetStore(spark, f"{tmp_path}/t", SUMMARY).read(), "cluster"
    ) == to_multiset(("2",))


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("cards --today 2025-08-01 --export {out}/csv", 2),
        ("scheduled cards --today 2025-08-02", 1),
        ("catch-up cards --today 2025-08-02", 3),
        ("catch-up cards --today 2025-08-02 --apply-changes", 2),
        ("backfill cards --progress {out}/progress", 3),
        ("refresh cards --mode patch", 0),
        ("archive --to {out}/archive", 0),
    ],
)
def test_card_table_commands_write_expected_row_count(
    spark, run, tmp_path, command, rows
):
    run(command + " --source {in} --table {out}/t")
    assert ParquetStore(spark, f"{tmp_path}/t", CARDS).read().count() == rows


def test_loads_from_source_database_into_warehouse(spark, run, database, tmp_path):
    source = PaymentSource.from_parquet(spark, f"{tmp_path}/source")
    for name in CORE_TABLES:
        database.append("payins" if name == "invoice" else name, source.table(name))
    db_config = (
        f'url = "{database.url}"\nconnections = 2\n[tables]\ninvoice = "payins"\n'
    )
    (tmp_path / "db.toml").write_text(db_config)
    location_args = "--source-database {out}/db.toml --warehouse {out}/db.toml"
    run(f"cards --today 2025-08-01 --table cards {location_args}")
    stored_df = DatabaseStore(database, "cards", CARDS).read()
    assert values(stored_df, "pan") == to_multiset(("card-1",), ("card-9",))


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("payer-counts {out}/payers.csv", "|p1      |2 "),
        ("report payer_clusters", "|p1      |2 "),
        ("report payer_clusters --apply-changes", "|p1      |1 "),
        ("report payer_clusters --days 2025-08-02 2025-08-09", "|p1      |1 "),
        (
            "report enriched_payouts --days 2025-08-01 2025-08-01 --payout-clients 7",
            "|70.00",
        ),
        ("audit --table {out}/t --repair", "missing_orders"),
        ("requests --table {out}/t", "bad_granularity"),
        ("validate --to {out}/t", "unknown_client"),
    ],
)
def test_commands_print_expected_output(run, tmp_path, capsys, command, printed):
    (tmp_path / "payers.csv").write_text("payer_id\np1\n")
    run(command + " --source {in}")
    assert printed in capsys.readouterr().out


def test_commands_write_their_own_output_tables(spark, run, tmp_path):
    run("mirror --source {in} --to {out}/mirror")
    assert (
        OrderMirror(spark, f"{tmp_path}/mirror/invoice", "invoice").read().count() == 1
    )
    run("copy --source {in} --to {out}/lake")
    run("bursts --source {out}/lake --days 2025-08-01 2025-08-31 --to {out}/bursts")
    run("stream payer-clusters --source {out}/lake --to {out}/live")
    assert values(
        LivePayerClusters(spark, f"{tmp_path}/live").read(), "cluster"
    ) == to_multiset(("2",))
    run(
        "export-stream payer-clusters --source {out}/lake --table {out}/live --output {out}/shown"
    )
    assert values(spark.read.parquet(f"{tmp_path}/shown"), "cluster") == to_multiset(
        ("2",)
    )
    run(
        "conform {in}/withdraw_engine.parquet --to {out}/conformed --output {out}/report"
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert ("order_id", "dropped") in values(report_df, "column_name", "state")


def test_nightly_and_repair_drift_publish_catalog_tables(spark, run):
    run("nightly --source {in} --to {out}/n --today 2025-08-01 --publish-in default")
    assert values(spark.table("card_daily"), "pan") == to_multiset(
        ("card-1",), ("card-9",)
    )
    run(
        "repair-drift --source {in} --table {out}/n/payment_summary --publish-as payment_summary"
    )
    assert values(spark.table("payment_summary"), "cluster") == to_multiset(
        ("1",), ("-",)
    )


def test_invalid_mode_is_rejected_before_writing(run, tmp_path):
    with pytest.raises(SystemExit):
        run(
            "summary --source {in} --table {out}/t --days 2025-08-01 2025-08-31 --modes upload"
        )
    assert not (tmp_path / "t").exists()
