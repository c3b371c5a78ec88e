from datetime import UTC, date, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from paytally.functions import parsing, times
from paytally.functions.clusters import cluster_label
from paytally.functions.extra import (
    with_card,
    with_bad_extra_flag,
    with_extracted,
    with_issuer,
)
from paytally.functions.measures import (
    EXACT_SUCCESS_AMOUNT,
    order_totals,
    published,
    round_measures,
)
from tests.support import parse_datetime, days, create_dataframe, invoice, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` yields the expected values."""

    def assert_expression_results(data_type: str, expression, expected: dict) -> None:
        df = create_dataframe(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression_results


def test_cluster_boundaries(check):
    labels = {
        None: "-",
        0: "-",
        1: "1",
        2: "2",
        3: "3 - 5",
        5: "3 - 5",
        6: "6 - 10",
        10: "6 - 10",
    }
    check("bigint", cluster_label("x"), labels | {11: "10+"})


def test_measures_use_floating_point_half_even_rounding(spark):
    df = create_dataframe(
        spark, "amount_sum double", [(0.125,), (0.545,), (1.015,), (2.675,), (None,)]
    )
    actual = [
        value for (value,) in df.selectExpr(round_measures("amount_sum")).collect()
    ]
    assert actual == [0.12, 0.55, 1.01, 2.68, None]


def test_totals_stay_exact_beyond_64_bits(make_source):
    max_amount = Decimal("9999999999999999.99")
    long_duration_seconds = 7000 * 365 * 86400
    orders = [
        invoice(id, amount=max_amount, took=long_duration_seconds) for id in range(2000)
    ]
    orders.append(invoice(-1, amount="-0.01", took=None))
    orders.append(invoice(-2, amount="0.07", took=None, status_id=3))
    orders_df = make_source(invoice=orders).invoices.withColumnRenamed("id", "order_id")
    measures = published("reject_amount_sum", "avg_close_time")
    row = (
        orders_df.agg(*order_totals(2))
        .selectExpr(EXACT_SUCCESS_AMOUNT, *measures)
        .first()
    )
    assert tuple(row) == (
        max_amount * 2000 - Decimal("0.01"),
        0.07,
        long_duration_seconds,
    )


def test_signed_totals_subtract_removed_orders(make_source):
    orders = [
        invoice(-1, amount=100_000, took=None, status_id=1),
        invoice(1, amount=3, took=2),
    ]
    signed_df = make_source(invoice=orders).invoices.selectExpr(
        "*", "id AS order_id", "id AS sign"
    )
    measures = published(
        "orders_count", "success_orders_count", "amount_sum", "avg_close_time"
    )
    row = signed_df.agg(*order_totals(2, "sign")).selectExpr(measures).first()
    assert tuple(row) == (0, 1, -99_997, 2)


# Synthetic JSON documents, some deliberately malformed, mapped to the expected (pan, bad_extra).
_JSON_CASES = {
    None: (None, False),
    "{}": (None, False),
    '\n{"cardDetails": {"pan": " a\\u0411 "}}\n': (" aБ ", False),
    '{"cardDetails": {"pan": 123456789012345678901234}}': (
        "123456789012345678901234",
        False,
    ),
    '{"cardDetails": {"pan": ""}, "binInfo": 7, "error": "x"}': ("", False),
    '{"cardDetails": {"pan": 1234567890123456.0}}': ("1234567890123456.0", False),
    '{"pan": 7.0, "cardDetails": {"pan": "1.50"}}': ("1.50", False),
    '{"cardDetails": {"pan": "a"}}],"whole":true} junk': (None, True),
    '{"cardDetails": {"pan": "a"}},{"seal":""}]} junk': (None, True),
    '{"cardDetails": {"pan": "a"}}],"more":[1': (None, True),
    '{"cardDetails": {"pan": null}}': (None, False),
    '{"cardDetails": {"PAN": "a"}}': (None, False),
    '{"cardDetails": ["a"]}': (None, False),
    '{"other": {"cardDetails": {"pan": "a"}}}': (None, False),
    "": (None, True),
    "null": (None, True),
    '[{"cardDetails": {"pan": "a"}}]': (None, True),
    '"{\\"cardDetails\\": {\\"pan\\": \\"a\\"}}"': (None, True),
    '{"cardDetails": {"pan": "a"}': (None, True),
    '{"cardDetails": {"pan": "a"}}}': (None, True),
    '{"cardDetails": {"pan": "a"}} x': (None, True),
    '{"cardDetails": {"pan": "a"}}, "x": 1': (None, True),
    '{"cardDetails": {"pan": "a"}}, {}': (None, True),
    '{"cardDetails": {"pan": "a"}}]}': (None, True),
    '{"cardDetails": {"pan": "a", "flag": tru}}': (None, True),
    '{"cardDetails": {"pan": "a"}, "note": "line\nbreak"}': (None, True),
    '{"cardDetails": {"pan": "a"}, "score": NaN}': (None, True),
    "{'cardDetails': {'pan': 'a'}}": (None, True),
}


def test_extracts_fields_only_from_valid_json_objects(spark):
    orders_df = create_dataframe(
        spark, "extra string", [(text,) for text in _JSON_CASES]
    )
    actual = with_bad_extra_flag(with_card(orders_df)).collect()
    assert {row.extra: (row.pan, row.bad_extra) for row in actual} == _JSON_CASES


def test_missing_issuer_field_does_not_affect_other_fields(spark):
    orders_df = create_dataframe(
        spark, "extra string", [('{"binInfo": {"country": "", "bankName": "B"}}',)]
    )
    assert tuple(with_issuer(orders_df).drop("extra").first()) == ("B", None, "")


def test_out_of_range_days_resolve_to_month_end(check):
    expected = {
        "2025-2-3": date(2025, 2, 3),
        "2025-02-31": date(2025, 2, 28),
        "2024-02-30": date(2024, 2, 29),
        "2025-04-00": date(2025, 4, 30),
        "2025-04-001": date(2025, 4, 30),
    }
    invalid_cases = dict.fromkeys(
        [None, "junk", "2025-13-01", "0000-01-01", "2025-01-01 ", "2025-01"]
    )
    check("string", parsing.repaired_date(col("x")), expected | invalid_cases)


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(["+2", "2.00", "3E+02", "2147483648", "nan"])
    check("string", parsing.read_int(col("x")), {"2.0": 2, "-007": -7} | invalid_cases)
    invalid_cases = dict.fromkeys(["1.005", "1,5", ".5", "1" * 17])
    check(
        "string",
        parsing.read_amount(col("x")),
        {"-0.5": Decimal("-0.50")} | invalid_cases,
    )


def test_timestamps_are_parsed_as_utc(check):
    expected = {
        "2025-03-09 02:30:00": parse_datetime("2025-03-09 02:30"),
        "2025-01-01T01:00:00.5+03:00": parse_datetime("2024-12-31 22:00:00.5"),
        "2025-01-01 23:00:00-00:30": parse_datetime("2025-01-01 23:30"),
    }
    invalid_cases = dict.fromkeys(
        ["NaT", "2025-02-30 00:00:00", "2025-01-01 00:00:00+18:01"]
    )
    check("string", parsing.read_timestamp(col("x")), expected | invalid_cases)


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Moscow", "America/New_York", "Asia/Kathmandu"]
)
def test_local_dates_respect_time_zone_across_dst_transitions(check, zone):
    starts = [
        parse_datetime("1969-12-31 00:00"),
        parse_datetime("2025-03-08 00:00"),
        parse_datetime("2025-11-02 00:00"),
    ]
    quarter_hours = [
        start + timedelta(minutes=15 * n) for start in starts for n in range(240)
    ]
    timestamps = quarter_hours + [
        ts - timedelta(microseconds=1) for ts in quarter_hours
    ]
    local_dates = {
        ts: ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date()
        for ts in timestamps
    }
    check("timestamp_ntz", times.to_local_date("x", zone), local_dates)
    expected_in_range = {ts: day == date(2025, 3, 9) for ts, day in local_dates.items()}
    check(
        "timestamp_ntz",
        times.within_days("x", [days("2025-03-09")], zone),
        expected_in_range,
    )


@pytest.mark.parametrize(
    ("granularity", "mark", "start"),
    [
        ("D", date(2025, 3, 31), date(2025, 2, 28)),
        ("W", date(2025, 8, 31), date(2025, 7, 28)),
        ("M", date(2025, 8, 31), date(2025, 8, 1)),
    ],
)
def test_lookback_start(check, granularity, mark, start):
    check("date", times.lookback_start("x", granularity), {mark: start})


def test_combined_card_and_issuer_extraction_matches_separate_extraction(spark):
    # Synthetic JSON documents, deliberately corrupted.
    issuers = [
        '{"bankName": "B", "country": 1.50}',
        '{"country": {"a": 1}}',
        "[{}]",
        '""',
        "7",
    ]
    cards = ['{"pan": "a"}', '[{"pan": "a"}]', '"a"', "null"]
    pairs = [
        (f'"binInfo": {issuer}', f'"cardDetails": {card}')
        for issuer in issuers
        for card in cards
    ]
    documents = [f"{{{', '.join(pair[::step])}}}" for pair in pairs for step in (1, -1)]
    orders_df = create_dataframe(
        spark, "extra string", [(text,) for text in [*_JSON_CASES, *documents]]
    )
    assert values(with_extracted(orders_df)) == values(
        with_card(with_issuer(orders_df))
    )
