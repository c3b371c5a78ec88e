"""Test reports against hand-computed results and check cross-report invariants."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paytally.periods import Slice
from paytally.plans.extracts import with_recipient
from paytally.plans.summary import payment_summary
from paytally.reports import (
    changes,
    conversion,
    engines,
    fraud,
    loyalty,
    money,
    quality,
)
from paytally.sources.payments import PaymentSource
from tests.support import (
    parse_datetime,
    make_payout_attempt,
    to_multiset,
    change,
    days,
    extra,
    create_dataframe,
    invoice,
    values,
)


@pytest.fixture
def awkward(spark, folders):
    return PaymentSource.from_parquet(spark, folders["awkward"])


@pytest.mark.parametrize("hot", [False, True])
def test_card_velocity_is_unaffected_by_session_timezone_dst(request, make_source, hot):
    if hot:
        request.getfixturevalue("at_scale")
    orders = [
        invoice(n, parse_datetime("2025-03-08 00:00") + timedelta(minutes=20 * n))
        for n in range(200)
    ]
    velocity_df = fraud.compute_card_velocity(make_source(invoice=orders).invoices)
    assert values(velocity_df, "id", "orders_1h", "orders_24h") == to_multiset(
        *[(n, min(n + 1, 3), min(n + 1, 72)) for n in range(200)]
    )


def test_duplicate_charge_gap_is_measured_from_previous_charge(make_source):
    charge_times = ["12:00", "12:00", "12:10", "12:20:00.000001"]
    orders = [
        invoice(id, f"2025-08-01 {charge_time}")
        for id, charge_time in enumerate(charge_times)
    ]
    duplicates_df = fraud.find_duplicate_charges(make_source(invoice=orders).invoices)
    assert values(duplicates_df, "id", "previous_id", "gap_seconds") == to_multiset(
        (1, 0, 0), (2, 1, 600)
    )


def test_card_testing_counts_card_as_failed_only_if_it_never_succeeded(make_source):
    card_attempts = [("a", 3), ("b", 3), ("c", None), ("d", 3), ("d", 2)]
    orders = [
        invoice(10 * ip_index + n, payer_ip=ip, extra=extra(card), status_id=status)
        for ip_index, ip in enumerate(["192.0.2.1", "unknown", None])
        for n, (card, status) in enumerate(card_attempts)
    ]
    flagged_df = fraud.detect_card_testing(make_source(invoice=orders).invoices)
    assert values(flagged_df) == to_multiset(("192.0.2.1", date(2025, 8, 1), 5, 4, 3))


def test_consecutive_low_success_days_form_one_outage(make_source):
    successes_by_day = {day: 18 for day in range(1, 13)} | {9: 2, 10: 0, 12: 15}
    orders = [
        invoice(
            100 * day + n, f"2025-08-{day:02} 12:00", status_id=2 if n < count else 3
        )
        for day, count in successes_by_day.items()
        for n in range(20)
    ]
    (outage,) = engines.detect_outages(make_source(invoice=orders).invoices).collect()
    assert (outage.first_day.day, outage.last_day.day, outage.success_rate) == (
        9,
        10,
        0.05,
    )
    assert outage.lost_orders == pytest.approx(16 + 146 / 9)


def test_peak_concurrency_treats_finish_time_as_exclusive(make_source):
    orders = [invoice(1, took=60), invoice(2, took=61), invoice(3, "2025-08-01 12:01")]
    concurrency_df = engines.compute_peak_concurrency(
        make_source(invoice=[*orders, invoice(4, took=None)])
    )
    assert values(concurrency_df, "orders_count", "peak_in_flight") == to_multiset(
        (3, 2)
    )


def test_concurrency_carries_over_midnight_and_days_without_new_orders(make_source):
    # Moscow days start at 21:00 UTC. The first order ends exactly at the start of August 4.
    orders = [
        invoice(1, "2025-08-01 20:00", took=49 * 3600),
        invoice(4, "2025-08-02 12:00"),
    ]
    orders += [invoice(n, "2025-08-01 20:30", took=3600) for n in (2, 3)]
    concurrency_df = engines.compute_peak_concurrency(make_source(invoice=orders))
    assert values(
        concurrency_df.withColumn("date", F.day("date")).drop("order_type", "engine_id")
    ) == to_multiset((1, 3, 3), (2, 1, 3), (3, 0, 1))


def test_restatements_include_only_changes_to_closed_days(make_source):
    changelog = [
        change(1, "I", invoice(1, "2025-09-04 22:00"), "2025-09-04 22:00"),
        change(2, "I", invoice(2, "2025-09-04 20:59", status_id=1), "2025-09-04 20:59"),
        change(3, "U", invoice(2, "2025-09-04 20:59"), "2025-09-04 21:01"),
    ]
    source = make_source(invoice_change=changelog)
    assert values(
        changes.compute_restatements(source.invoices, source.table("invoice_change"))
    ) == to_multiset((date(2025, 9, 5), date(2025, 9, 4), 1, 0, 1, 10))


def test_snapshot_plus_daily_deltas_equals_current_totals(awkward):
    def compute_totals(invoices_df) -> Counter:
        dated_df = invoices_df.where("created_at IS NOT NULL")
        success_amount_expr = "sum(if(status_id = 2, amount, 0)) AS amount"
        return Counter(
            dated_df.selectExpr("count(*) AS orders", success_amount_expr)
            .first()
            .asDict()
        )

    deltas_df = changes.compute_daily_deltas(
        awkward.invoices, awkward.table("invoice_change")
    )
    delta_exprs = (
        "sum(orders_change) AS orders",
        "sum(success_amount_change) AS amount",
    )
    expected = compute_totals(awkward.invoices)
    expected.update(deltas_df.selectExpr(*delta_exprs).first().asDict())
    assert expected == compute_totals(awkward.current().invoices)


def test_mix_and_rate_effects_sum_to_rate_change_per_dimension(awkward):
    summary_df = payment_summary(awkward, [Slice("invoice", "M")])
    success_rate = F.sum("success_orders_count") / F.sum("orders_count")
    rate_by_month = dict(
        summary_df.groupBy(F.month("date_start")).agg(success_rate).collect()
    )
    grouped_effects = conversion.compute_change_drivers(summary_df).groupBy(
        F.month("month"), "dimension"
    )
    total_effects = grouped_effects.agg(expr("sum(mix_effect + rate_effect)")).collect()
    assert total_effects
    for month, _, effect in total_effects:
        assert effect == pytest.approx(rate_by_month[month] - rate_by_month[month - 1])


def test_right_censored_new_payer_does_not_lower_repeat_curve(make_source):
    payer_days = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("c", 9)]
    orders = [
        invoice(id, f"2025-08-0{day} 12:00", payer_id=payer)
        for id, (payer, day) in enumerate(payer_days)
    ]
    curve_df = loyalty.compute_repeat_curve(make_source(invoice=orders).invoices)
    assert values(curve_df) == to_multiset((3960, 2, 2, 1, 0.5))


def test_payer_concentration_is_weighted_by_paid_amount(make_source):
    orders = [
        invoice(1),
        invoice(2, amount=20),
        invoice(3, payer_id="p2"),
        invoice(4, status_id=3),
    ]
    concentration_df = money.compute_payer_concentration(
        make_source(invoice=orders).invoices
    )
    assert values(
        concentration_df, "payers", "top_payer_share", "effective_payers"
    ) == to_multiset((2, 0.75, 1.6))


def test_fuzzy_match_picks_payer_id_with_most_orders(spark, make_source):
    payer_ids = ["007", "007", "7", "Ann"]
    invoices_df = make_source(
        invoice=[invoice(n, payer_id=p) for n, p in enumerate(payer_ids)]
    ).invoices
    payer_list_df = create_dataframe(
        spark, "payer_id string", [(id,) for id in ("7.0", " ann", "7", "x", "", None)]
    )
    assert values(
        quality.fuzzy_match_payer_ids(invoices_df, payer_list_df)
    ) == to_multiset(("7.0", 2, "007", 2), (" ann", 1, "Ann", 1), ("x", 0, None, None))


def test_amount_outliers_are_detected_per_currency(make_source):
    orders = [
        invoice(n, amount=amount)
        for n, amount in enumerate([12.34, 12.99, 12, 1298, 1299])
    ]
    orders.append(invoice(9, amount=5000, currency_id=None))
    outliers_df = quality.find_amount_outliers(make_source(invoice=orders).invoices)
    assert values(outliers_df, "id", "usual_amount") == to_multiset(
        (4, Decimal("12.99"))
    )


def test_cube_subtotals_count_distinct_payers_across_engines(make_source):
    orders = [
        invoice(1),
        invoice(2, engine_id=None, status_id=3),
        invoice(3, payer_id="p2"),
    ]
    cube_df = conversion.build_monthly_cube(make_source(invoice=orders))
    by_engine_df = cube_df.where(
        "coalesce(client_name, payment_system, cluster) IS NULL"
    )
    assert values(
        by_engine_df, "engine", "orders_count", "success_rate", "user_count"
    ) == to_multiset(("Gate", 2, 1, 2), ("-", 1, 0, 1), (None, 3, 2 / 3, 2))
    assert cube_df.count() == 4 * (1 + 2 + 2 + 3)


def test_order_finishing_at_midnight_counts_in_previous_day_backlog(make_source):
    orders = [
        invoice(1, "2025-07-01 12:00", took=None),
        invoice(2, "2025-08-01 20:00", took=3600),
    ]
    orders += [
        invoice(3, "2025-08-01 20:00", took=3599),
        invoice(4, "2025-08-02 21:00", took=None),
    ]
    backlog_df = engines.compute_daily_backlog(
        make_source(invoice=orders), days("2025-08-01", "2025-08-03")
    )
    assert values(
        backlog_df.selectExpr("day(date) AS day", "open_count", "carried_count")
    ) == to_multiset((1, 2, 1), (2, 1, 1), (3, 2, 1))


def test_status_history_merges_consecutive_versions_with_same_status(make_source):
    first_ts, second_ts, third_ts = (f"2025-09-0{day} 00:00" for day in (5, 6, 7))
    changelog = [
        change(1, "U", invoice(1, status_id=1), first_ts),
        change(3, "D", {"id": 1}, third_ts),
    ]
    changelog += [change(2, "U", invoice(1, status_id=None), second_ts)] * 2
    source = make_source(invoice=[invoice(1, status_id=1)], invoice_change=changelog)
    assert values(
        changes.build_status_history(source.invoices, source.table("invoice_change"))
    ) == to_multiset(
        (1, 1, 1, False, None, parse_datetime(second_ts)),
        (1, 2, None, False, parse_datetime(second_ts), parse_datetime(third_ts)),
        (1, 3, None, True, parse_datetime(third_ts), None),
    )


def test_payout_joins_latest_paid_invoice_as_of_attempt_time(make_source):
    payins = [invoice(1), invoice(2), invoice(3, "2025-08-01 12:30", status_id=3)]
    attempt_times = ["2025-08-01 11:59", "2025-08-01 12:00", "2025-08-01 13:00:00.5"]
    source = make_source(
        invoice=payins,
        withdraw_engine=[
            make_payout_attempt(id, time) for id, time in enumerate(attempt_times)
        ],
        withdraw=[{"id": 1, "recipient": "card-1"}],
    )
    joined_df = fraud.join_latest_payin(
        with_recipient(source.payout_attempts, source), source.invoices
    )
    assert values(joined_df, "attempt_id", "invoice_id", "gap_seconds") == to_multiset(
        (0, None, None), (1, 2, 0), (2, 2, 3600.5)
    )


def test_failover_counts_only_attempts_after_an_unsuccessful_attempt(make_source):
    attempt_specs = [
        (1, 1, 5),
        (1, 2, None),
        (1, None, 4),
        (1, 1, 4),
        (2, 1, 5),
        (2, 2, 4),
        (None, 1, 5),
    ]
    attempts = [
        make_payout_attempt(id, order_id=order, engine_id=engine, status_id=status)
        for id, (order, engine, status) in enumerate(attempt_specs)
    ]
    assert values(
        engines.compute_failover_rates(
            make_source(withdraw_engine=attempts).payout_attempts
        )
    ) == to_multiset((1, 2, 2, 1, 0.5), (2, None, 1, 1, 1))


def test_retry_after_exactly_30_minutes_belongs_to_same_checkout(make_source):
    orders = [invoice(1, status_id=3), invoice(2, "2025-08-01 12:30")]
    orders += [invoice(3, "2025-08-01 13:00:01", status_id=3), invoice(4, amount=11)]
    assert values(
        conversion.compute_checkout_conversion(make_source(invoice=orders).invoices)
    ) == to_multiset((3960, date(2025, 8, 1), 3, 4, 1, 1, 2 / 3))


def test_changes_are_deduplicated_and_counted_by_order_age(make_source):
    changelog = [change(n, "U", invoice(1, "2025-09-04 23:59")) for n in (1, 1, 2)]
    changelog += [
        change(3, "I", invoice(2, "2025-09-06 00:00")),
        change(4, "U", invoice(3)),
    ]
    source = make_source(invoice_change=[*changelog, change(5, "D", {"id": 3})])
    assert values(
        changes.compute_age_at_change(invoice=source.table("invoice_change"))
    ) == to_multiset(
        ("invoice", -1, 1, 1, 0.75),
        ("invoice", 1, 2, 1, 0.25),
        ("invoice", 35, 1, 1, 0),
    )
