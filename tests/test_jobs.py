"""Test how jobs update stored tables, including reruns and recovery from interruption."""

import random
from datetime import date

import pytest

from paytally.jobs import sql
from paytally.jobs.archive import ImportedArchive, load_archived_cards
from paytally.jobs.audit import audit_summary, repair_drift, repair_summary
from paytally.jobs.backfill import backfill
from paytally.jobs.bursts import BurstLog
from paytally.jobs.load import catch_up, load, load_requests
from paytally.jobs.mirror import OrderMirror
from paytally.jobs.nightly import get_or_create_mirrors, run_night
from paytally.jobs.queries import database_card_publish
from paytally.jobs.refresh import refresh
from paytally.jobs.rollups import PayerBatches
from paytally.jobs.runs import run_cards, run_summary
from paytally.jobs.validation import ValidatedOrders
from paytally.periods import ALL_DAYS, Slice
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import SCHEMAS
from paytally.stores import merged
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import DatabaseStore, ParquetStore
from paytally.stores.sizing import PartitionSizing
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    change,
    days,
    extra,
    create_dataframe,
    invoice,
    get_physical_plan,
    values,
    write_tables,
)

PAYIN_SLICES = [Slice("payin")]


@pytest.fixture
def cards(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "cards"), CARDS)


@pytest.fixture
def summary(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "summary"), SUMMARY)


@pytest.fixture
def awkward(spark, folders):
    return PaymentSource.from_parquet(spark, folders["awkward"])


def make_card_invoice(
    id: int, pan: str, created: str = "2025-08-20 12:00", **fields
) -> dict:
    return invoice(id, created, extra=extra(pan), **fields)


INITIAL_INVOICES = [
    make_card_invoice(1, "unchanged", "2025-08-31 12:00", took=None),
    make_card_invoice(2, "late success", status_id=1),
    make_card_invoice(3, "late order"),
    make_card_invoice(4, "only the count"),
    make_card_invoice(5, "below rounding"),
    make_card_invoice(6, "vanished", "2025-08-10 12:00"),
    make_card_invoice(7, "too old", "2025-07-30 12:00"),
]
UPDATED_INVOICES = [
    make_card_invoice(1, "unchanged", "2025-08-31 12:00", took=None),
    make_card_invoice(2, "late success"),
    make_card_invoice(3, "late order"),
    make_card_invoice(8, "late order"),
    make_card_invoice(4, "only the count"),
    make_card_invoice(9, "only the count", amount=0, status_id=3),
    make_card_invoice(5, "below rounding", took=1.004),
    make_card_invoice(10, "new"),
    make_card_invoice(11, "after the mark", "2025-09-01 12:00"),
]
# Expected (pan, orders_count, success_orders_count) rows after a refresh.
EXPECTED_IN_ALL_MODES = [
    (pan, 1, 1) for pan in ("unchanged", "late success", "below rounding", "too old")
]
EXPECTED_BY_MODE = {
    "patch": [("late order", 1, 2), ("only the count", 1, 1), ("vanished", 1, 1)],
    "sync": [("late order", 2, 2), ("only the count", 2, 1), ("new", 1, 1)],
}


@pytest.mark.parametrize("place", ["folder", "database"])
@pytest.mark.parametrize(("mode", "changed"), [("patch", 2), ("sync", 5)])
def test_refresh(request, make_source, cards, place, mode, changed):
    if place == "database":
        cards = DatabaseStore(request.getfixturevalue("database"), "cards", CARDS)
    load(cards, make_source(invoice=INITIAL_INVOICES), PAYIN_SLICES)
    updated_source = make_source(invoice=UPDATED_INVOICES)
    assert refresh(cards, updated_source, mode).count() == changed
    assert refresh(cards, updated_source, mode).isEmpty()
    stored_rows = values(cards.read(), "pan", "orders_count", "success_orders_count")
    assert stored_rows == to_multiset(*EXPECTED_IN_ALL_MODES, *EXPECTED_BY_MODE[mode])


def test_refresh_of_empty_table_is_noop(make_source, summary):
    assert refresh(summary, make_source(invoice=INITIAL_INVOICES)).isEmpty()
    assert summary.table.version().number == 0


@pytest.mark.parametrize("published", [0, 1])
def test_interrupted_card_run_can_be_retried(make_source, cards, stop_after, published):
    load(cards, make_source(invoice=INITIAL_INVOICES), PAYIN_SLICES)
    updated_source = make_source(invoice=UPDATED_INVOICES)
    with stop_after(published), pytest.raises(Stopped):
        run_cards(cards, updated_source, date(2025, 9, 1), order_types=["payin"])
    run_cards(cards, updated_source, date(2025, 9, 1), order_types=["payin"])
    stored_rows = values(cards.read(), "pan", "orders_count", "success_orders_count")
    assert stored_rows == to_multiset(
        *EXPECTED_IN_ALL_MODES, *EXPECTED_BY_MODE["patch"], ("after the mark", 1, 1)
    )


@pytest.mark.parametrize(
    "choice",
    [
        {"modes": ["load", "update"]},
        {"granularities": ["Y"]},
        {"order_types": ["payin"]},
    ],
)
def test_invalid_option_is_rejected_before_writing(make_source, summary, choice):
    with pytest.raises(ValueError, match="unknown"):
        run_summary(summary, make_source(invoice=INITIAL_INVOICES), ALL_DAYS, **choice)
    assert summary.table.version().number == 0


def test_load_expands_date_range_to_full_period(make_source, summary):
    source = make_source(
        invoice=[invoice(1, "2025-07-28 12:00"), invoice(2, "2025-08-03 12:00")]
    )
    load(summary, source, [Slice("invoice", "W", days("2025-08-01"))])
    stored_rows = values(summary.read(), "date_start", "orders_count", "user_count")
    assert stored_rows == to_multiset((date(2025, 7, 28), 2, 1))


def test_audit_detects_historical_corrections_and_missing_days(make_source, summary):
    orders = [invoice(day, f"2025-04-0{day} 12:00") for day in range(1, 5)]
    load(summary, make_source(invoice=[orders[0], orders[2]]), [Slice("invoice")])
    corrected_source = make_source(
        invoice=[invoice(1, "2025-04-01 12:00", amount=4), *orders[1:]]
    )
    assert values(audit_summary(summary, corrected_source)) == to_multiset(
        ("invoice", "D", date(2025, 4, 1), 0, 0, -6, 2),
        ("invoice", "D", date(2025, 4, 2), 1, 1, 10, 1),
    )
    repaired_slices = repair_summary(summary, corrected_source)
    assert repaired_slices == [Slice("invoice", "D", days("2025-04-01", "2025-04-02"))]
    assert not repair_summary(summary, corrected_source)
    # Only the third day's cluster is stale, and the orders that changed it are not in a change log.
    assert repair_summary(summary, corrected_source, thorough=True) == [
        Slice("invoice", "D", days("2025-04-03"))
    ]


def test_audit_detects_changes_that_preserve_period_totals(make_source, summary):
    orders = {
        day: invoice(day, f"2025-04-0{day} 12:00", payer_id=f"p{day}")
        for day in range(2, 8)
    }
    change_log = [
        change(1, "I", invoice(1, "2025-04-01 12:00")),
        change(2, "U", orders[2] | {"engine_id": 2}),
        change(3, "U", orders[3] | {"extra": extra(bank="other")}),
        change(4, "U", orders[4] | {"finished_at": None}),
        change(5, "I", invoice(9, payer_id="p5", order_type_id=3)),
        change(6, "U", orders[6]),
    ]
    snapshot = make_source(invoice=orders.values(), invoice_change=change_log)
    load(summary, snapshot, [Slice("invoice")])
    stale_df = audit_summary(summary, snapshot.current())
    assert values(
        stale_df.selectExpr("day(date_start) AS day", "stale_rows")
    ) == to_multiset((1, 1), (2, 2), (3, 2), (4, 1), (5, 2))
    repair_summary(summary, snapshot.current())
    assert audit_summary(summary, snapshot.current(), thorough=True).isEmpty()


def test_drift_repair_rewrites_only_periods_with_payer_cluster_changes(
    make_source, summary
):
    orders = [
        invoice(1, "2025-03-10 12:00"),
        invoice(2, "2025-04-02 12:00", payer_id="p2"),
    ]
    change_log = [
        change(1, "I", invoice(3)),
        change(2, "U", orders[1] | {"status_id": 3}),
    ]
    snapshot = make_source(invoice=orders, invoice_change=change_log)
    load(summary, snapshot, [Slice("invoice")])
    initial_version = summary.table.version()
    assert (
        not repair_drift(summary, snapshot, snapshot)
        and summary.table.version() == initial_version
    )

    repair_drift(summary, snapshot, snapshot.current())
    assert values(
        summary.read(), "date_start", "cluster", "success_orders_count"
    ) == to_multiset((date(2025, 3, 10), "1", 1), (date(2025, 4, 2), "1", 1))
    (unchanged_piece,) = set(initial_version.pieces) & set(
        summary.table.version().pieces
    )
    assert unchanged_piece.partition.endswith("2025-04-02")


@pytest.mark.parametrize("published", [2, 4])
def test_nightly_retry_applies_only_changes_up_to_run_date(
    make_source, summary, cards, tmp_path, stop_after, published
):
    change_log = [
        change(1, "I", invoice(2, "2025-09-05 12:00")),
        change(2, "D", {"id": 1}, "2025-09-06"),
    ]
    source = make_source(invoice=[invoice(1)], invoice_change=change_log)
    job_args = (summary, cards, source, str(tmp_path / "orders"))
    with stop_after(published), pytest.raises(Stopped):
        run_night(*job_args, date(2025, 9, 5))
    run_night(*job_args, date(2025, 9, 5))
    assert values(summary.read(), "cluster", "orders_count") == {("2", 1): 2}
    assert values(cards.read(), "date") == to_multiset(
        (date(2025, 8, 1),), (date(2025, 9, 5),)
    )


def test_nightly_run_recomputes_both_tables_without_reparsing_json(
    make_source, summary, cards, tmp_path, monkeypatch
):
    original_replace, plans = ParquetStore.replace, []

    def replace_spy(store, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_replace(store, df, *args, **kwargs)

    monkeypatch.setattr(ParquetStore, "replace", replace_spy)
    change_log = [change(1, "I", invoice(2, extra=extra("card-2", "Other")))]
    source = make_source(invoice=[invoice(1)], invoice_change=change_log)
    run_night(summary, cards, source, str(tmp_path / "orders"), date(2025, 9, 5))
    assert values(summary.read(), "bank_name") == to_multiset(("B",), ("Other",))
    assert values(cards.read(), "pan") == to_multiset(("card-1",), ("card-2",))
    assert ["from_json" in plan for plan in plans] == [False, False]


def test_nightly_run_includes_full_first_local_day_and_prior_history(
    make_source, summary, cards, tmp_path
):
    timestamps = ["2025-05-01 12:00", "2025-08-04 22:00", "2025-09-05 12:00"]
    orders = [invoice(id, created) for id, created in enumerate(timestamps)]
    change_log = [change(1, "U", invoice(1, timestamps[1], amount=7), "2025-09-06")]
    source = make_source(invoice=orders, invoice_change=change_log)
    for day in (5, 6):
        run_night(summary, cards, source, str(tmp_path / "orders"), date(2025, 9, day))
    first_day_df = summary.read().where("date_start = DATE '2025-08-05'")
    assert values(first_day_df, "cluster", "amount_sum") == to_multiset(("3 - 5", 7))


@pytest.mark.parametrize("parsed", [False, True])
def test_nightly_run_reuses_mirrors_written_by_other_jobs(
    spark, make_source, summary, cards, tmp_path, parsed
):
    change_log = [change(1, "I", make_card_invoice(2, "b"))]
    source = make_source(invoice=[make_card_invoice(1, "a")], invoice_change=change_log)
    path = f"{tmp_path}/orders"
    OrderMirror(spark, f"{path}/invoice", "invoice", parsed=parsed).seed(
        source.invoices
    )
    unparsed_mirror = OrderMirror(spark, f"{path}/invoice", "invoice")
    unparsed_mirror.merge(source.table("invoice_change"))
    run_night(summary, cards, source, path, date(2025, 9, 5))
    assert values(cards.read(), "pan") == to_multiset(("a",), ("b",))
    assert values(unparsed_mirror.read()) == values(source.current().invoices)
    assert (
        "extra_pan" in get_or_create_mirrors(source, path)["invoice"].read().columns
    ) == parsed


def test_card_publish_is_idempotent_after_interruption(
    spark, database, tmp_path, monkeypatch
):
    def raise_stopped(*_):
        raise Stopped

    folder = write_tables(
        tmp_path, invoice=INITIAL_INVOICES, invoice_change=[change(1, "D", {"id": 6})]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("paytally.jobs.queries.load", raise_stopped)
        database_card_publish(spark, folder, database)
    for _ in range(2):
        published_df = database_card_publish(spark, folder, database)
        assert_matches_sql(published_df, folder, sql.DATABASE_CARD_PUBLISH)


def test_catch_up_reloads_from_watermark_through_today(make_source, cards):
    orders = [invoice(id, f"2025-08-0{1 + id // 2} 12:00") for id in range(8)]
    catch_up(cards, make_source(invoice=orders[1:3]), date(2025, 8, 2))
    catch_up(cards, make_source(invoice=orders), date(2025, 8, 3))
    assert values(
        cards.read().selectExpr("day(date) AS day", "orders_count")
    ) == to_multiset((1, 1), (2, 2), (3, 2))


@pytest.mark.parametrize(("published", "left"), [(0, [7, 8]), (1, [7, 8]), (2, [8])])
def test_backfill_resumes_incomplete_months(
    make_source, cards, tmp_path, stop_after, published, left
):
    source = make_source(invoice=INITIAL_INVOICES)
    progress_path = str(tmp_path / "progress")
    with stop_after(published), pytest.raises(Stopped):
        backfill(cards, source, progress_path, months_per_step=1)
    assert [
        month_start.month for month_start in backfill(cards, source, progress_path)
    ] == left
    assert values(cards.read(), "orders_count") == {(1,): len(INITIAL_INVOICES)}


def test_backfill_rerun_reloads_open_month(make_source, cards, tmp_path):
    progress_path = str(tmp_path / "progress")
    backfill(cards, make_source(invoice=INITIAL_INVOICES), progress_path)
    updated_source = make_source(
        invoice=[*INITIAL_INVOICES, make_card_invoice(10, "new")]
    )
    assert backfill(cards, updated_source, progress_path) == [date(2025, 8, 1)]
    assert cards.read().count() == len(INITIAL_INVOICES) + 1


def test_rejected_requests_are_reported_and_load_nothing(spark, make_source, summary):
    requests = [
        (1, "d", "invoice", "2025-08-01", "2025-08-31"),
        (2, "D", None, "2025-08-01", "2025-08-31"),
        (3, "D", "invoice", "today", "2025-08-31"),
        (4, "M", "invoice", "2025-08-00", "2025-08-30"),
    ]
    requests_df = create_dataframe(spark, SCHEMAS["load_request"], requests)
    rejected_df = load_requests(
        summary, make_source(invoice=INITIAL_INVOICES), requests_df
    )
    assert values(rejected_df, "request_id", "verdict") == to_multiset(
        (1, "bad_granularity"), (2, "bad_order_type"), (3, "bad_date"), (4, "empty")
    )
    assert summary.read().isEmpty()


def test_mirror_merges_out_of_order_batches(
    spark, awkward, folders, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_PIECES", 1)
    mirror = OrderMirror(spark, str(tmp_path), "invoice", PartitionSizing(ids=50))
    change_log_df = awkward.table("invoice_change")
    for batch in random.Random(0).sample(range(3), 3):
        mirror.seed(awkward.invoices)
        mirror.merge(change_log_df.where(f"change_id % 3 = {batch}"))
    final_version = mirror.table.version()
    mirror.merge(change_log_df)
    assert mirror.table.version() == final_version
    assert_matches_sql(mirror.read(), folders["awkward"], sql.INVOICE_MERGE_CHANGES)


def test_merge_appends_only_newer_changes_to_affected_partitions(
    spark, make_source, tmp_path
):
    def make_change_log(*changes):
        return make_source(invoice_change=changes).table("invoice_change")

    mirror = OrderMirror(spark, str(tmp_path), "invoice", PartitionSizing(ids=10))
    mirror.seed(make_source(invoice=map(invoice, (1, 12, 13, 24))).invoices)
    mirror.merge(
        make_change_log(
            change(5, "U", invoice(1, amount=5)), change(6, "U", invoice(12, amount=6))
        )
    )
    initial_pieces = set(mirror.table.version().pieces)
    older_change = change(4, "U", invoice(1))
    newer_change = change(7, "U", invoice(12, amount=7))
    staged = mirror.stage(
        make_change_log(older_change, newer_change, change(8, "D", {"id": 13}))
    )
    assert values(mirror.effect(staged), "id", "amount", "sign") == to_multiset(
        (12, 6, -1), (12, 7, 1), (13, 10, -1)
    )
    assert all("/part=1/" in file for file in mirror.effect(staged).inputFiles())
    mirror.publish(staged)
    assert [
        piece.partition for piece in initial_pieces ^ set(mirror.table.version().pieces)
    ] == ["1"]
    assert values(mirror.read(), "id", "amount") == to_multiset(
        (1, 5), (12, 7), (24, 10)
    )


def test_every_order_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    validated = ValidatedOrders(spark, str(tmp_path))
    validated.check(awkward)
    for order_type, orders_df in [
        ("invoice", awkward.invoices),
        ("payout", awkward.payout_attempts),
    ]:
        clean_rows = values(validated.clean(order_type))
        quarantined_rows = values(validated.quarantined(order_type).drop("rules"))
        assert (
            clean_rows
            and quarantined_rows
            and clean_rows + quarantined_rows == values(orders_df)
        )


def test_malformed_archive_rows_are_quarantined_with_raw_values(
    spark, make_source, tmp_path
):
    source = make_source(
        payin_archive=[{"amount": " 1,5", "status_id": "x"}, {"amount": " "}]
    )
    archive = ImportedArchive(spark, str(tmp_path))
    archive.replace(source.table("payin_archive"))
    quarantined_rows = values(archive.quarantine.read(), "amount", "bad_columns")
    assert quarantined_rows == to_multiset((" 1,5", "amount,status_id"))
    assert values(archive.typed.read(), "amount") == {(None,): 2}


def test_archive_load_overwrites_only_archived_days(make_source, cards):
    row = {
        "order_id": "1",
        "created_at": "2025-08-20 01:00:00",
        "pan": "dumped",
        "currency": "USD",
    }
    source = make_source(invoice=INITIAL_INVOICES, payin_archive=[row, row])
    load(cards, source, PAYIN_SLICES)
    load_archived_cards(cards, source.table("payin_archive"))
    assert values(cards.read(), "pan", "orders_count") == to_multiset(
        ("dumped", 1), ("unchanged", 1), ("vanished", 1), ("too old", 1)
    )


def test_bursts_are_appended_and_sorted_by_order_count_descending(
    spark, make_source, tmp_path
):
    source = make_source(
        invoice=[invoice(1, "2025-08-02 12:00"), invoice(2), invoice(3)]
    )
    burst_log = BurstLog(spark, str(tmp_path))
    burst_log.append(source, days("2025-08-02"))
    burst_log.append(source, days("2025-08-01"))
    assert [row.orders_count for row in burst_log.busiest_first().collect()] == [2, 1]


def test_payer_batches_do_not_reread_closed_months(spark, make_source, tmp_path):
    batches = PayerBatches(spark, str(tmp_path))
    batches.update(make_source(invoice=[invoice(1, "2025-07-01 12:00"), invoice(2)]))
    recent_source = make_source(
        invoice=[invoice(2), invoice(3), invoice(4, "2025-09-01 12:00")]
    )
    batches.update(recent_source, days("2025-08-01", "2025-09-30"))
    assert values(batches.totals()) == to_multiset(("p1", 4, 3))


def test_payer_batches_recompute_only_months_with_late_or_corrected_invoices(
    spark, make_source, tmp_path
):
    april, may, june, july = (invoice(n, f"2025-0{n}-09 12:00") for n in range(4, 8))
    batches = PayerBatches(spark, str(tmp_path))
    batches.update(make_source(invoice=[april, may, june, july]))
    updated_source = make_source(
        invoice=[april, april | {"id": 9}, may | {"payer_id": "p2"}, july]
    )
    assert batches.update(updated_source) == [days("2025-04-01", "2025-06-30")]
    assert values(batches.totals()) == to_multiset(("p1", 3, 2), ("p2", 1, 1))
    assert not batches.update(updated_source)
