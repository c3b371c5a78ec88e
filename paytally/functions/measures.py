"""Measures for the summary and card tables.

Orders are first aggregated into *totals*: counts and exact sums that can be re-aggregated in any
order. Published measures are derived from totals last, so they never depend on partitioning.

Amounts are summed in cents and durations in microseconds. A single 64-bit sum could overflow in a
large group, and a wide decimal sum takes about twice as long, so the high and low bits of each
value are summed separately. This is exact for up to 2^40 orders per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from paytally.functions.times import seconds_between

_LOW_BITS = 23

TOTAL_COLUMNS = (
    "orders_count",
    "success_orders_count",
    "close_count",
    "amount_high",
    "amount_low",
    "success_high",
    "success_low",
    "close_high",
    "close_low",
)


def has_status(status: int) -> Column:
    """Test ``status_id`` for null-safe equality with ``status``; negation keeps null statuses."""
    return F.expr(f"status_id <=> {status:d}")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def close_seconds() -> Column:
    """Return exact seconds from order creation to completion, or null for open orders."""
    return seconds_between("created_at", "finished_at")


def order_totals(success_status: int, sign_col: str | None = None) -> list[Column]:
    """Build the aggregate expressions for ``TOTAL_COLUMNS``. Orders must have a ``created_at``.

    Args:
        sign_col: A column containing 1 for orders to add and -1 for orders to subtract.
    """

    def count_sql(condition: str) -> str:
        return sum_sql(f"int({condition})") if sign_col else f"count_if({condition})"

    def sum_sql(expr: str) -> str:
        return (
            f"coalesce(sum({sign_col} * ({expr})), 0)" if sign_col else f"sum({expr})"
        )

    is_success = f"status_id <=> {success_status:d}"
    cents = "coalesce(bigint(amount * 100), 0)"
    value_exprs = {
        "amount": cents,
        "success": f"if({is_success}, {cents}, 0)",
        "close": "(finished_at - created_at) div INTERVAL '0.000001' SECOND",
    }
    aggregates = [
        f"{count_sql('order_id IS NOT NULL')} AS orders_count",
        f"{count_sql(is_success)} AS success_orders_count",
        f"{count_sql('finished_at IS NOT NULL')} AS close_count",
    ]
    for name, expr in value_exprs.items():
        high = f"shiftright({expr}, {_LOW_BITS})"
        low = f"({expr}) & {2**_LOW_BITS - 1}"
        aggregates += [
            f"{sum_sql(high)} AS {name}_high",
            f"{sum_sql(low)} AS {name}_low",
        ]
    return [F.expr(aggregate) for aggregate in aggregates]


def _minor_units_sql(high: str, low: str, data_type: str = "double") -> str:
    return f"(cast({high} AS {data_type}) * {2**_LOW_BITS} + ({low}))"


# SQL expressions that derive the published measures, as doubles, from TOTAL_COLUMNS.
MEASURES = {
    "amount_sum": f"{_minor_units_sql('amount_high', 'amount_low')} / 100",
    "success_amount_sum": f"{_minor_units_sql('success_high', 'success_low')} / 100",
    "reject_amount_sum": (
        f"{_minor_units_sql('amount_high - success_high', 'amount_low - success_low')} / 100"
    ),
    "avg_close_time": f"{_minor_units_sql('close_high', 'close_low')} / 1e6 / nullif(close_count, 0)",
}

# The successful amount from TOTAL_COLUMNS as a decimal, for reports that must be exact to the cent.
EXACT_SUCCESS_AMOUNT = (
    f"{_minor_units_sql('success_high', 'success_low', 'decimal(19,0)')} * 0.01"
)


def published(*columns: str) -> list[str]:
    """Build select expressions for ``columns``, deriving any measures from ``TOTAL_COLUMNS``."""
    return [
        f"{MEASURES[name]} AS {name}" if name in MEASURES else name for name in columns
    ]


def round_measures(*columns: str) -> list[str]:
    """Build select expressions for ``columns``, rounding measures to two decimals for storage.

    Values are scaled, rounded half to even and scaled back, all in binary floating point.
    ``round`` and ``bround`` use decimal digits and give different results for values like 1.015.
    """
    return [
        f"rint({name} * 100) / 100 AS {name}" if name in MEASURES else name
        for name in columns
    ]
