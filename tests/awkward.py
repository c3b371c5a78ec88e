"""Small synthetic source tables that cover edge cases.

Low-cardinality values make ties, duplicates and exact boundary gaps common. Every nullable column
contains some nulls, and the keys are skewed: one payer, card, payout order and changed id each
account for about a third of the rows.
"""

import random
from datetime import timedelta

from tests.support import parse_datetime, make_payout_attempt, change, extra, invoice

_TIMESTAMPS = [
    parse_datetime("2025-02-27 10:00"),
    parse_datetime("2025-03-09 02:30"),
    parse_datetime("2025-03-31 21:00"),
    parse_datetime("2025-06-09 20:59:59.999999"),
    parse_datetime("2025-07-27 21:00"),
    parse_datetime("2025-07-31 20:30"),
    parse_datetime("2025-08-01 23:59:59"),
    parse_datetime("2025-08-19 08:00"),
    parse_datetime("2025-08-29 00:00"),
    parse_datetime("2025-08-31 20:59:59.5"),
    parse_datetime("2025-09-03 12:00"),
]
_GAPS = [
    0,
    0,
    0,
    0.000001,
    0.5,
    59,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    5400,
    86400,
]
_PAYERS = [
    "",
    " p1",
    "P1",
    "007",
    "7",
    "7.0",
    "платель",
    'a"b,c',
    *[f"p{n}" for n in range(70)],
]
_CARDS = ["", " card-1", "card-1 ", "p1", *[f"card-{n}" for n in range(150)]]
_EDGE_CASE_EXTRAS = [
    None,
    "{}",
    "[]",
    "null",
    '"{}"',
    '{"binInfo": {"bankName": "B"}, "cardDetails": {"pan": "card-1"',
    '{"binInfo": [], "cardDetails": {"pan": 42}}',
    '{"bininfo": {"bankName": "B"}, "cardDetails": {"pan": null}}',
    '{\n"binInfo": {"bankName": "\\u0411 \\"x\\",\\r\\n", "country": ""}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def skewed_choice(hot_value, candidates):
        return hot_value if rng.random() < 1 / 3 else rng.choice(candidates)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def generate_common_fields() -> dict:
        valid_extra = extra(
            skewed_choice("card-0", _CARDS),
            rng.choice(["B", "b", "", "-", "C", "D", "É"]),
        )
        return {
            "created": maybe_null(
                rng.choice(_TIMESTAMPS) + timedelta(seconds=rng.choice(_GAPS))
            ),
            "took": rng.choice(
                [None, None, -3.25, 0, 0.125, 1.015, 2.675, 40, 200_000]
            ),
            "amount": maybe_null(
                skewed_choice(10, [0, -5.5, 0.01, 10, 999_999_999.99])
            ),
            "client_id": maybe_null(skewed_choice(3960, [3960, 3949, 1])),
            "currency_id": maybe_null(skewed_choice(1, [1, 1, 2, 3, 4, 9])),
            "engine_id": maybe_null(rng.choice([1, 1, 2, 9])),
            "extra": (
                rng.choice(_EDGE_CASE_EXTRAS) if rng.random() < 0.15 else valid_extra
            ),
        }

    def generate_invoice(id: int) -> dict:
        return invoice(
            id,
            payer_id=maybe_null(skewed_choice("kiosk", _PAYERS)),
            status_id=maybe_null(rng.choice([1, 2, 2, 3, 4])),
            order_type_id=maybe_null(rng.choice([1, 1, 2, 2, 3, 4, 9])),
            **generate_common_fields(),
        )

    def generate_payout_attempt(id: int) -> dict:
        order_id = maybe_null(skewed_choice(1, range(1, 70)))
        status_id = maybe_null(rng.choice([2, 4, 5]))
        return make_payout_attempt(
            id, order_id=order_id, status_id=status_id, **generate_common_fields()
        )

    def generate_change_log(row_factory, ids: range) -> list[dict]:
        changes = []
        for change_id in range(len(ids) // 2):
            id = skewed_choice(ids[5], ids)
            op = rng.choice("IUUUD")
            changed_at = f"2025-09-0{rng.randint(3, 6)} 12:30"
            changes.append(
                change(
                    change_id,
                    op,
                    {"id": id} if op == "D" else row_factory(id),
                    changed_at,
                )
            )
        changes += rng.sample(changes, 20)
        return rng.sample(changes, len(changes))

    return {
        "invoice": [generate_invoice(id) for id in range(500)],
        "invoice_change": generate_change_log(generate_invoice, range(560)),
        "withdraw": [
            {"id": id, "recipient": maybe_null(skewed_choice("card-0", _CARDS))}
            for id in range(1, 60)
        ]
        + [{"id": 99, "recipient": "card-1"}],
        "withdraw_engine": [generate_payout_attempt(id) for id in range(250)],
        "withdraw_engine_change": generate_change_log(
            generate_payout_attempt, range(280)
        ),
        "payer_list": [
            {
                "payer_id": maybe_null(payer),
                "note": rng.choice([None, "", 'a,"b"\r\nc\\']),
            }
            for payer in [*_PAYERS[:12], "unknown"] * 2
        ],
        "payin_archive": _generate_archive(rng),
        "load_request": _generate_requests(rng),
    }


_DATE_STRINGS = [
    None,
    "",
    "today",
    "2025-8-1",
    "2025-07-28",
    "2025-08-19",
    "2025-02-30",
    "2024-02-30",
    "2025-06-00",
    "2025-08-001",
    "2025-03-99999999999999999999",
    "2025-13-01",
    "2025-00-10",
    "0000-01-01",
    "0001-01-01",
    " 2025-08-01",
    "2025-08-01\n",
    "2025/08/01",
    "２０２５-08-01",
]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "granularity": rng.choice(["D", "W", "M"] * 3 + ["d", None]),
            "order_type": rng.choice(["invoice", "payout"] * 4 + ["payin", None]),
            "date_start": rng.choice(_DATE_STRINGS),
            "date_end": rng.choice(_DATE_STRINGS[2:9]),
        }
        for request_id in range(40)
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    numbers = [
        "2",
        "2",
        " 2.0 ",
        "-007",
        "2.00",
        "+2",
        "3E+09",
        "nan",
        "",
        " ",
        "\t2",
        None,
    ]
    numbers += ["2147483648", "9223372036854775808", "2\n"]
    amounts = [
        "10",
        "-0.5",
        " 1.25",
        "1.005",
        "1,5",
        ".5",
        "5.",
        "1" * 17,
        "nan",
        "",
        None,
    ]
    timestamps = [
        "2025-01-05 10:00:00",
        "2025-01-05T23:59:59.999999Z",
        " 2025-01-06 01:00:00.5+03:00 ",
        "2025-01-05 22:00:00-03:30",
        "2025-01-06 10:00:00+18:00",
    ] * 4 + [
        "2025-01-06 10:00:00+18:01",
        "2025-02-30 10:00:00",
        "2025-01-05 24:00:00",
        "2025-01-05 10:00:60",
        "2025-01-05 10:00:00.1234567",
        "2025-01-05 10:00",
        "NaT",
        "",
        None,
    ]
    rows = [
        {
            "order_id": rng.choice(numbers),
            "amount": rng.choice(amounts),
            "payer_id": rng.choice([None, "", " p1"]),
            "created_at": rng.choice(timestamps),
            "status_id": rng.choice(numbers),
            "engine_id": rng.choice(numbers),
            "finished_at": rng.choice(timestamps),
            "currency": rng.choice(["USD", "USD", "", None]),
            "pan": rng.choice(["card-1", "card-1 ", "", None]),
            "processing_date": rng.choice(_DATE_STRINGS),
        }
        for _ in range(200)
    ]
    return rows + rows[:30]
