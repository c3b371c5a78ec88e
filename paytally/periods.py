"""Date ranges, calendar periods and the table slices that jobs operate on."""

import calendar
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

# Day, Monday-to-Sunday week, calendar month.
GRANULARITIES = ("D", "W", "M")


def require_choice(label: str, value: str, choices: Sequence[str]) -> None:
    """Raise unless ``value`` is one of ``choices``, so a typo never falls through to a default."""
    if value not in choices:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of {', '.join(choices)}"
        )


def add_days(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


@dataclass(frozen=True, order=True)
class DayRange:
    """A date range from ``first`` to ``last``, both inclusive. An omitted end is unbounded."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def period(cls, day: date, granularity: str) -> "DayRange":
        """Return the day, week or month containing ``day``."""
        require_choice("granularity", granularity, GRANULARITIES)
        if granularity == "W":
            return cls(add_days(day, -day.weekday()), add_days(day, 6 - day.weekday()))
        if granularity == "M":
            _, days_in_month = calendar.monthrange(day.year, day.month)
            return cls(day.replace(day=1), day.replace(day=days_in_month))
        return cls(day, day)

    @property
    def is_empty(self) -> bool:
        return self.first > self.last

    def covers(self, other: "DayRange") -> bool:
        return self.first <= other.first and other.last <= self.last

    def overlaps(self, other: "DayRange") -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)

    def within(self, other: "DayRange") -> "DayRange":
        return DayRange(max(self.first, other.first), min(self.last, other.last))

    def padded(self, days: int) -> "DayRange":
        return DayRange(add_days(self.first, -days), add_days(self.last, days))

    def widened(self, granularity: str) -> "DayRange":
        """Expand the range to fully cover every period it overlaps."""
        if self.is_empty:
            return self
        return DayRange(
            self.period(self.first, granularity).first,
            self.period(self.last, granularity).last,
        )

    def narrowed(self, granularity: str) -> "DayRange":
        """Shrink the range to the complete periods it contains."""
        first_period = self.period(self.first, granularity)
        last_period = self.period(self.last, granularity)
        return DayRange(
            (
                self.first
                if first_period.first == self.first
                else add_days(first_period.last, 1)
            ),
            (
                self.last
                if last_period.last == self.last
                else add_days(last_period.first, -1)
            ),
        )


ALL_DAYS = DayRange()


def merge_ranges(ranges: Iterable[DayRange]) -> list[DayRange]:
    """Merge overlapping or adjacent ranges and return them sorted, dropping empty ones."""
    merged: list[DayRange] = []
    for days in sorted(days for days in ranges if not days.is_empty):
        if merged and days.first <= add_days(merged[-1].last, 1):
            merged[-1] = DayRange(merged[-1].first, max(merged[-1].last, days.last))
        else:
            merged.append(days)
    return merged


def scheduled_period(as_of: date, granularity: str) -> DayRange:
    """Return a scheduled load's period: ``as_of``, or the last full week or month before it."""
    current_period = DayRange.period(as_of, granularity)
    if granularity == "D":
        return current_period
    return DayRange.period(add_days(current_period.first, -1), granularity)


@dataclass(frozen=True)
class Slice:
    """A date range in one series of a table: the unit that jobs compute, replace and delete."""

    order_type: str
    granularity: str = "D"
    days: DayRange = ALL_DAYS

    def __post_init__(self) -> None:
        require_choice("granularity", self.granularity, GRANULARITIES)

    def __str__(self) -> str:
        return (
            f"{self.order_type} {self.granularity} {self.days.first}..{self.days.last}"
        )

    def widened(self) -> "Slice":
        return replace(self, days=self.days.widened(self.granularity))

    @property
    def whole_periods(self) -> DayRange:
        return self.days.narrowed(self.granularity)


def merge_slices(slices: Iterable[Slice]) -> list[Slice]:
    """Merge overlapping or adjacent slices within each series."""
    ranges_by_series = defaultdict(list)
    for table_slice in slices:
        ranges_by_series[table_slice.order_type, table_slice.granularity].append(
            table_slice.days
        )
    return [
        Slice(*series, days)
        for series in sorted(ranges_by_series)
        for days in merge_ranges(ranges_by_series[series])
    ]
