"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

These functions are independent of the session time zone. They avoid ``date_trunc``,
``timestampdiff`` and casts to ``timestamp``, which all depend on it.
"""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    convert_timezone,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    last_day,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from paytally.periods import (
    GRANULARITIES,
    DayRange,
    add_days,
    merge_ranges,
    require_choice,
)

SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with OR. The parser balances the tree, keeping long lists shallow."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def between_days(day: str, day_range: DayRange) -> str:
    """Build a SQL predicate that checks the date column ``day`` against an inclusive range."""
    return f"`{day}` >= DATE '{day_range.first}' AND `{day}` <= DATE '{day_range.last}'"


def date_literal(day: date) -> Column:
    """Build a date literal, avoiding the legacy Java calendar conversion that ``lit`` performs."""
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to ``timestamp_ntz``; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds(num_seconds: int) -> Column:
    """Build an interval literal for the given number of seconds."""
    return expr(f"INTERVAL {num_seconds:d} SECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return exact fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # The cast truncates toward zero, so measure from datetime.min to keep the value non-negative.
    origin = datetime.min
    epoch_offset = int((datetime(1970, 1, 1) - origin).total_seconds())
    return expr(
        f"bigint(`{timestamp_col}` - TIMESTAMP_NTZ '{origin}') - {epoch_offset}"
    )


def to_utc_ntz(timestamp_col: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return timestamp_literal(datetime(1970, 1, 1)) + microsecond * unix_micros(
        timestamp_col
    )


def to_local_time(timestamp_col: Column | str, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    if zone == "UTC":
        return _to_column(timestamp_col)
    return convert_timezone(lit("UTC"), lit(zone), timestamp_col)


def to_local_date(timestamp_col: str, zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    if zone == "UTC":
        return _to_column(timestamp_col).cast("date")
    # from_utc_timestamp looks the zone up once per task, convert_timezone once per row.
    local_ts = from_utc_timestamp(timestamp_seconds(epoch_seconds(timestamp_col)), zone)
    return date_from_unix_date(floor(unix_seconds(local_ts) / SECONDS_PER_DAY))


def within_days(timestamp_col: str, ranges: Iterable[DayRange], zone: str) -> Column:
    """Check whether a UTC timestamp falls within any of the given date ranges in ``zone``.

    The bounds are converted rather than the column to allow predicate pushdown.
    The upper bound is the next midnight, exclusive, so the last second of the day is included.
    """
    zone_name = ZoneInfo(zone).key

    def midnight_sql(day: date) -> str:
        return f"convert_timezone('{zone_name}', 'UTC', TIMESTAMP_NTZ '{day} 00:00:00')"

    def build_range_predicate(day_range: DayRange) -> str:
        conditions = [f"`{timestamp_col}` IS NOT NULL"]
        if day_range.first != date.min:
            conditions.append(f"`{timestamp_col}` >= {midnight_sql(day_range.first)}")
        if day_range.last != date.max:
            conditions.append(
                f"`{timestamp_col}` < {midnight_sql(add_days(day_range.last, 1))}"
            )
        return " AND ".join(conditions)

    return any_of(map(build_range_predicate, merge_ranges(ranges)))


def period_start(day: Column | str, granularity: str) -> Column:
    """Return the start date of the daily, weekly or monthly period containing ``day``."""
    require_choice("granularity", granularity, GRANULARITIES)
    if granularity == "D":
        return _to_column(day)
    return trunc(day, "week" if granularity == "W" else "month")


def period_end(day: Column | str, granularity: str) -> Column:
    """Return the last date of the daily, weekly or monthly period containing ``day``."""
    start = period_start(day, granularity)
    if granularity == "D":
        return start
    return date_add(start, 6) if granularity == "W" else last_day(start)


def lookback_start(mark: Column | str, granularity: str) -> Column:
    """Return the first date to refresh, given the stored series' high-water mark ``mark``."""
    if granularity == "D":
        return add_months(mark, -1)
    return period_start(date_sub(mark, 30) if granularity == "W" else mark, granularity)


def by_granularity(func: Callable[[str, str], Column], day: str) -> Column:
    """Apply ``func(day, granularity)`` using each row's ``granularity`` value."""
    return coalesce(
        *[
            when(expr(f"granularity = '{granularity}'"), func(day, granularity))
            for granularity in GRANULARITIES
        ]
    )
