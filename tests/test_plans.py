"""Test the payment summary, daily card table and extracts against hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from paytally.jobs.lake import copy_to_lake
from paytally.periods import DayRange, Slice
from paytally.plans import extracts
from paytally.plans.adhoc import run_query
from paytally.plans.cards import card_daily
from paytally.plans.payers import count_listed_payer_orders
from paytally.plans.refresh import build_table_rows
from paytally.plans.summary import payment_summary
from paytally.rules import Rules
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import SCHEMAS
from paytally.stores.layouts import CARDS, SUMMARY
from tests.support import (
    parse_datetime,
    make_payout_attempt,
    to_multiset,
    change,
    days,
    extra,
    create_dataframe,
    invoice,
    measure_max_shuffle_records,
    get_physical_plan,
    values,
)

FIRST, SECOND = date(2025, 8, 1), date(2025, 8, 2)


@pytest.fixture
def source(make_source):
    return make_source(
        invoice=[
            invoice(1, "2025-08-01 09:00", 1.5, amount=100),
            invoice(2, "2025-08-01 10:00", 2.5, amount=50, status_id=3),
            invoice(
                3, "2025-07-31 21:00", None, amount=25, status_id=None, order_type_id=2
            ),
            invoice(4, "2025-08-01 11:00", order_type_id=3),
            invoice(
                5,
                "2025-08-01 23:59:59.5",
                10,
                amount=40,
                payer_id="p2",
                extra=extra("card-2"),
            ),
            invoice(6, "2025-03-15 12:00", payer_id="p2"),
            invoice(7, took=None, amount=None, payer_id=None, status_id=1, extra="{}"),
            invoice(8, "2025-08-01 13:00", 4, amount=7, payer_id="p3", currency_id=9),
            invoice(9, "2025-09-10 12:00", payer_id="p3", order_type_id=3),
        ],
        withdraw_engine=[
            make_payout_attempt(1, amount=30, status_id=2),
            make_payout_attempt(2, amount=30),
            make_payout_attempt(3, amount=5, order_id=None),
            make_payout_attempt(4, amount=99, client_id=1),
        ],
        withdraw=[{"id": 1, "recipient": "card-9"}],
    )


def test_daily_invoice_summary(source):
    summary_df = payment_summary(
        source, [Slice("invoice", "D", DayRange(FIRST, SECOND))]
    )
    assert values(
        summary_df, "date_start", "currency", "bank_name", "cluster", *SUMMARY.measures
    ) == to_multiset(
        (FIRST, "USD", "B", "3 - 5", 3, 1, 1, 175.0, 100.0, 75.0, 2.0),
        (FIRST, "USD", "-", "-", 1, 0, 0, 0.0, 0.0, 0.0, None),
        (FIRST, "-", "B", "2", 1, 1, 1, 7.0, 7.0, 0.0, 4.0),
        (SECOND, "USD", "B", "1", 1, 1, 1, 40.0, 40.0, 0.0, 10.0),
    )


def test_payout_summary_counts_only_attempts_with_order_id(source):
    summary_df = payment_summary(source, [Slice("payout", "W")])
    assert values(
        summary_df, "date_start", "date_end", "cluster", *SUMMARY.measures
    ) == to_multiset(
        (date(2025, 7, 28), date(2025, 8, 3), "-", 2, 2, 0, 65.0, 35.0, 30.0, 1.0)
    )


def test_card_daily_uses_utc_days_including_last_second(source):
    assert values(
        card_daily(source, CARDS.slices(DayRange(FIRST, FIRST)))
    ) == to_multiset(
        ("payin", FIRST, "card-1", "USD", 2, 1, 150.0, 100.0, 50.0, 2.0),
        ("payin", FIRST, "card-2", "USD", 1, 1, 40.0, 40.0, 0.0, 10.0),
        ("payout", FIRST, "card-9", "USD", 2, 1, 60.0, 30.0, 30.0, 1.0),
    )


def test_rules_configure_payout_clients_and_history_range(source):
    rules = Rules(payout_clients=(1,), history=DayRange(last=date(2025, 8, 31)))
    summary_df = payment_summary(
        source, SUMMARY.slices(DayRange(FIRST), granularities=["D"]), rules
    )
    assert values(summary_df, "amount_sum", "cluster") == to_multiset(
        (175.0, "3 - 5"), (0.0, "-"), (7.0, "1"), (40.0, "2"), (99.0, "-")
    )


def test_clusters_can_use_precomputed_history(spark, source):
    history_df = create_dataframe(
        spark, "payer_id string, orders_count bigint", [("p2", 11)]
    )
    summary_df = payment_summary(
        source, [Slice("invoice", "D", DayRange(SECOND))], history=history_df
    )
    assert values(summary_df, "cluster") == to_multiset(("10+",))


def test_single_pass_over_mixed_slices_matches_per_granularity_runs(spark, folders):
    source = PaymentSource.from_parquet(spark, folders["sample"])
    slices = [
        Slice("invoice", "D", days("2025-08-05", "2025-08-06")),
        Slice("invoice", "W", days("2025-08-06", "2025-08-19")),
        Slice("invoice", "M", days("2025-07-30", "2025-08-02")),
        Slice("invoice", "M", days("2025-08-15", "2025-08-20")),
    ]
    per_granularity_dfs = [
        payment_summary(source, subset)
        for subset in (slices[:1], slices[1:2], slices[2:])
    ]
    assert values(payment_summary(source, slices)) == sum(
        map(values, per_granularity_dfs), Counter()
    )


@pytest.mark.parametrize(
    ("extract", "count"),
    [
        (extracts.invoice_extract, 5),
        (extracts.payout_extract, 3),
        (extracts.card_payin_extract, 4),
        (extracts.card_payout_extract, 3),
    ],
)
def test_extract_range_is_inclusive_and_empty_when_reversed(source, extract, count):
    assert extract(source, DayRange(FIRST, FIRST)).count() == count
    assert extract(source, DayRange(SECOND, FIRST)).isEmpty()


def test_bound_parameters_prevent_sql_injection(source):
    query = "SELECT id FROM {invoice} WHERE array_contains(:ids, payer_id) AND created_at >= :since"
    since = parse_datetime("2025-08-01 16:00+03:00")
    result_df = run_query(source, query, {"ids": ["p3", "p3"], "since": since})
    assert values(result_df) == to_multiset((8,), (9,))
    for payer_ids in ([], ["p3') OR true --", "{invoice}", ":since"]):
        assert run_query(source, query, {"ids": payer_ids, "since": since}).isEmpty()
    with pytest.raises(ValueError, match="unknown table"):
        run_query(source, "SELECT * FROM {invoices}", {})


def test_summary_uses_predicate_pushdown_and_column_pruning(source):
    plan = get_physical_plan(
        payment_summary(source, SUMMARY.slices(DayRange(FIRST, SECOND)))
    )
    assert "GreaterThanOrEqual(created_at,2025-07-31T21:00)" in plan
    assert "LessThan(created_at,2025-08-02T21:00)" in plan
    assert "In(client_id, [3949,3960])" in plan
    assert "payer_ip" not in plan
    assert plan.count("from_json(") == len(SUMMARY.order_types)


def test_lake_copy_prunes_date_partitions_and_skips_json_parsing(source, tmp_path):
    lake = copy_to_lake(source, str(tmp_path))
    plan = get_physical_plan(
        payment_summary(lake, [Slice("invoice", "D", DayRange(FIRST, FIRST))])
    )
    assert "<= 2025-08-02" in plan.split("PartitionFilters")[1]
    assert not any(
        fragment in plan for fragment in ("from_json", "extra:string", "pan:string")
    )


def test_lake_copy_matches_source_with_and_without_changelog(spark, folders, tmp_path):
    source = PaymentSource.from_parquet(spark, folders["awkward"])
    lake = copy_to_lake(source, str(tmp_path), list(SCHEMAS))
    for layout in (SUMMARY, CARDS):
        for original, copy in [(source, lake), (source.current(), lake.current())]:
            daily_slices = layout.slices(
                days("2025-07-28", "2025-08-29"), granularities=["D"]
            )
            expected = values(build_table_rows(layout, original, daily_slices))
            assert values(build_table_rows(layout, copy, daily_slices)) == expected


def test_listed_payer_counts_use_exclusive_history_start(spark, make_source):
    orders = [invoice(1, "2025-03-31 21:00"), invoice(2, "2025-03-31 21:00:00.000001")]
    payer_list_df = create_dataframe(
        spark, "payer_id string", [("p1",), ("p1",), ("absent",)]
    )
    counts_df = count_listed_payer_orders(
        make_source(invoice=orders).invoices, payer_list_df
    )
    assert values(counts_df) == to_multiset(("p1", 1))


def test_single_day_summary_shuffles_only_active_payer_history(make_source, at_scale):
    history = [invoice(n, "2025-05-01 12:00", payer_id=f"p{n}") for n in range(500)]
    source = make_source(
        invoice=history, invoice_change=[change(1, "I", invoice(900))]
    ).current()
    summary_df = payment_summary(source, [Slice("invoice", "D", days("2025-08-01"))])
    assert values(summary_df, "cluster") == to_multiset(("2",))
    assert measure_max_shuffle_records(summary_df) < 5


def test_single_day_card_totals_shuffle_only_referenced_payout_orders(
    make_source, at_scale
):
    source = make_source(
        withdraw_engine=[
            make_payout_attempt(1, order_id=100),
            make_payout_attempt(2, order_id=300),
        ],
        withdraw=[{"id": n, "recipient": f"card-{n}"} for n in range(500)],
    )
    card_days_df = card_daily(source, [Slice("payout", "D", days("2025-08-01"))])
    assert values(card_days_df, "pan") == to_multiset(("card-100",), ("card-300",))
    assert "GreaterThanOrEqual(id,100), LessThanOrEqual(id,300)" in get_physical_plan(
        card_days_df
    )
    assert measure_max_shuffle_records(card_days_df) < 5
