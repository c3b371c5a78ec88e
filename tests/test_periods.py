from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.periods import (
    ALL_DAYS,
    GRANULARITIES,
    DayRange,
    Slice,
    merge_ranges,
    merge_slices,
    scheduled_period,
)
from tests.support import days

_dates = st.dates(date(2023, 12, 1), date(2024, 4, 1))
_ranges = st.builds(DayRange, _dates, _dates)
_deterministic_settings = settings(database=None, deadline=None, derandomize=True)


def each_day(span: DayRange) -> set[date]:
    return {span.first + timedelta(n) for n in range((span.last - span.first).days + 1)}


@pytest.mark.parametrize(
    ("granularity", "expected"),
    [
        ("D", days("2025-09-03")),
        ("W", days("2025-08-25", "2025-08-31")),
        ("M", days("2025-08-01", "2025-08-31")),
    ],
)
def test_scheduled_period_is_given_day_or_last_full_period(granularity, expected):
    assert scheduled_period(date(2025, 9, 3), granularity) == expected


@_deterministic_settings
@given(_ranges, st.sampled_from(GRANULARITIES))
def test_widened_covers_overlapping_periods_and_narrowed_keeps_full_periods(
    span, granularity
):
    covered_days = each_day(span)
    periods = [each_day(DayRange.period(day, granularity)) for day in covered_days]
    assert each_day(span.widened(granularity)) == set().union(*periods)
    assert each_day(span.narrowed(granularity)) == set().union(
        *filter(covered_days.issuperset, periods)
    )


@_deterministic_settings
@given(st.lists(_ranges, max_size=6))
def test_merged_ranges_cover_same_days_and_are_not_adjacent(spans):
    merged = merge_ranges(spans)
    assert set().union(*map(each_day, merged)) == set().union(*map(each_day, spans))
    assert all(
        (later.first - earlier.last).days > 1
        for earlier, later in zip(merged, merged[1:])
    )


@pytest.mark.parametrize("granularity", GRANULARITIES)
def test_unbounded_range_stays_unbounded(granularity):
    assert ALL_DAYS.widened(granularity) == ALL_DAYS.narrowed(granularity) == ALL_DAYS


def test_slices_merge_only_within_same_series():
    first_day = days("2025-08-01")
    second_day = days("2025-08-02")
    slices = [
        Slice("payout", days=first_day),
        *[Slice("invoice", days=day) for day in (second_day, first_day)],
    ]
    assert merge_slices(slices) == [
        Slice("invoice", days=days("2025-08-01", "2025-08-02")),
        Slice("payout", days=first_day),
    ]


def test_unknown_granularity_is_rejected():
    with pytest.raises(ValueError, match="unknown granularity 'd'"):
        Slice("invoice", "d")
