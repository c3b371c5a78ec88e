"""Partitioning schemes and partition sizing for stored tables."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from paytally.periods import DayRange, require_choice

# Length of the ISO date prefix used as the partition value at each granularity.
DATE_SPANS = {"day": 10, "month": 7, "year": 4}


class Partitioning(NamedTuple):
    """The partitioning scheme of a table.

    Attributes:
        name: SQL expression for the partition value, limited to letters, digits, ``-`` and ``_``.
        gather: Whether to shuffle by partition value before writing. Needed when there are many
            partitions, as every task would otherwise write a small file to each one.
    """

    name: str = "'all'"
    gather: bool = False


UNPARTITIONED = Partitioning()


@dataclass(frozen=True)
class PartitionSizing:
    """Partition granularity: finer reduces write amplification; coarser gives fewer, larger files.

    Attributes:
        dates: Granularity of date partitions: ``day``, ``month`` or ``year``.
        buckets: Number of buckets in a hash-partitioned table.
        ids: Number of order IDs per range partition. IDs are sequential, so recent orders, which
            change most often, fall in the last few partitions.
    """

    dates: str = "day"
    buckets: int = 32
    ids: int = 1 << 24

    def __post_init__(self) -> None:
        require_choice("date partition", self.dates, tuple(DATE_SPANS))

    def by_date(self, date_col: str, within: tuple[str, ...] = ()) -> Partitioning:
        """Partition by the ``within`` columns followed by the date."""
        parts = ", ".join(
            [*within, f"left(string(date({date_col})), {DATE_SPANS[self.dates]})"]
        )
        return Partitioning(f"concat_ws('_', {parts})", gather=True)

    def by_hash(self, key: str) -> Partitioning:
        return Partitioning(f"pmod(xxhash64({key}), {self.buckets:d})", gather=True)

    def by_id_range(self, key: str = "id") -> Partitioning:
        return Partitioning(f"{key} div {self.ids:d}", gather=True)


DEFAULT_SIZING = PartitionSizing()


def get_partition_day_range(partition: str) -> DayRange:
    """Return the date range covered by a date partition."""
    if len(partition) == DATE_SPANS["year"]:
        return DayRange(date(int(partition), 1, 1), date(int(partition), 12, 31))
    if len(partition) == DATE_SPANS["month"]:
        return DayRange.period(date.fromisoformat(f"{partition}-01"), "M")
    return DayRange.period(date.fromisoformat(partition), "D")
