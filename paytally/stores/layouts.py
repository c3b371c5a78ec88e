"""Table layouts of the two stored aggregates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from paytally.functions.times import any_of, between_days
from paytally.periods import ALL_DAYS, GRANULARITIES, DayRange, Slice, require_choice
from paytally.sources.schemas import parse_column_names


@dataclass(frozen=True)
class TableLayout:
    """Layout of a periodic aggregate table whose series are loaded and refreshed independently.

    Attributes:
        key_schema: DDL of the key columns.
        measure_schema: DDL of the measure columns.
        series: Key columns that identify a series; each is also an attribute of ``Slice``.
        start: Name of the period start date column.
        end: Name of the period end date column (inclusive).
    """

    name: str
    key_schema: str
    measure_schema: str
    series: tuple[str, ...]
    start: str
    end: str
    order_types: tuple[str, ...]
    granularities: tuple[str, ...]

    @property
    def schema(self) -> str:
        return f"{self.key_schema}, {self.measure_schema}"

    @property
    def columns(self) -> list[str]:
        return parse_column_names(self.schema)

    @property
    def keys(self) -> list[str]:
        return parse_column_names(self.key_schema)

    @property
    def measures(self) -> list[str]:
        return parse_column_names(self.measure_schema)

    def slices(
        self,
        days: DayRange = ALL_DAYS,
        order_types: Sequence[str] | None = None,
        granularities: Sequence[str] | None = None,
    ) -> list[Slice]:
        """Return one slice over ``days`` for each selected series (all by default)."""
        return self.checked(
            Slice(order_type, granularity, days)
            for granularity in (
                self.granularities if granularities is None else granularities
            )
            for order_type in (self.order_types if order_types is None else order_types)
        )

    def checked(self, slices: Iterable[Slice]) -> list[Slice]:
        """Validate that this table supports each slice's series and return the slices."""
        slices = list(slices)
        for slice_ in slices:
            require_choice("order type", slice_.order_type, self.order_types)
            require_choice("granularity", slice_.granularity, self.granularities)
        return slices

    def series_of(self, slice_: Slice) -> tuple[str, ...]:
        return tuple(getattr(slice_, name) for name in self.series)

    def inside(self, slices: Iterable[Slice]) -> Column:
        """Build a predicate matching rows whose period is fully contained in any slice."""

        def build_predicate(slice_: Slice) -> str:
            conditions = [f"{name} = '{getattr(slice_, name)}'" for name in self.series]
            return " AND ".join(
                [*conditions, between_days(self.start, slice_.whole_periods)]
            )

        return any_of(map(build_predicate, self.checked(slices)))


SUMMARY = TableLayout(
    name="payment_summary",
    key_schema=(
        "granularity string, order_type string, date_start date, date_end date, currency string, "
        "payment_system string, bank_name string, bank_country string, cluster string, "
        "engine string, client_name string"
    ),
    measure_schema=(
        "orders_count bigint, success_orders_count bigint, user_count bigint, amount_sum double, "
        "success_amount_sum double, reject_amount_sum double, avg_close_time double"
    ),
    series=("order_type", "granularity"),
    start="date_start",
    end="date_end",
    order_types=("invoice", "payout"),
    granularities=GRANULARITIES,
)

CARDS = TableLayout(
    name="card_daily",
    key_schema="order_type string, date date, pan string, currency string",
    measure_schema=(
        "orders_count bigint, success_orders_count bigint, amount_sum double, "
        "success_amount_sum double, reject_amount_sum double, avg_close_time double"
    ),
    series=("order_type",),
    start="date",
    end="date",
    order_types=("payout", "payin"),
    granularities=("D",),
)
