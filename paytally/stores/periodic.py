"""Interchangeable Parquet and database storage backends for the summary and card tables."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from paytally.operators.frames import empty_frame
from paytally.periods import DayRange, Slice, merge_ranges
from paytally.sources.database import Database, Statement
from paytally.stores.layouts import TableLayout
from paytally.stores.sizing import (
    DEFAULT_SIZING,
    PartitionSizing,
    get_partition_day_range,
)
from paytally.stores.versioned import Segment, Version, VersionedTable
from paytally.stores.views import register_view


class PeriodStore(Protocol):
    """Storage interface for a periodic aggregate table. All writes are atomic."""

    layout: TableLayout

    def read(self, slices: Sequence[Slice] | None = None) -> DataFrame:
        """Read the periods fully contained in the slices (all periods by default)."""

    def marks(self) -> DataFrame:
        """Return each non-empty series with its high-water mark (last stored day) as ``mark``."""

    def replace(
        self, df: DataFrame, slices: Sequence[Slice], may_empty: bool = False
    ) -> list[Slice]:
        """Overwrite the slices with ``df``, creating the table if it does not exist.

        A slice with no incoming rows is more likely to indicate a broken source than no orders,
        so it is left unchanged unless ``may_empty`` is set. Returns the slices that were replaced.
        """

    def delete(self, slices: Sequence[Slice]) -> None:
        """Delete the periods fully contained in the slices."""


class ParquetStore:
    """A ``PeriodStore`` backed by Parquet, partitioned by series and date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        sizing: PartitionSizing = DEFAULT_SIZING,
    ):
        self.layout = layout
        partitioning = sizing.by_date(layout.start, within=layout.series)
        self.table = VersionedTable(
            spark, path, layout.schema, partitioning, [layout.start]
        )

    def read(self, slices: Sequence[Slice] | None = None) -> DataFrame:
        if slices is None:
            return self.table.read()
        segments = self._matching(self.table.version(), slices, DayRange.overlaps)
        return self.table.read(segments).where(self.layout.inside(slices))

    def marks(self) -> DataFrame:
        partitions = {
            segment: _place(segment) for segment in self.table.version().pieces
        }
        latest_ranges = dict(sorted(partitions.values()))
        latest_segments = [
            s
            for s, (series, days) in partitions.items()
            if days.last >= latest_ranges[series].first
        ]
        high_water_mark = F.max(self.layout.end).alias("mark")
        return (
            self.table.read(latest_segments)
            .groupBy(*self.layout.series)
            .agg(high_water_mark)
        )

    def replace(
        self, df: DataFrame, slices: Sequence[Slice], may_empty: bool = False
    ) -> list[Slice]:
        base = self.table.version()
        staged = self.table.stage(df)
        target_slices = list(slices) if may_empty else self._filled(slices, staged)
        self._swap(base, target_slices, staged)
        return target_slices

    def delete(self, slices: Sequence[Slice]) -> None:
        self._swap(self.table.version(), slices, [])

    def publish_as(self, name: str) -> None:
        """Register a view that tracks the latest version, for readers without this library."""
        register_view(self.table, name)

    def _filled(self, slices: Sequence[Slice], segments: list[Segment]) -> list[Slice]:
        """Return the slices with rows in the segments. Daily partitions are resolved by name."""
        partitions = [_place(segment) for segment in segments]
        if all(days.first == days.last for _, days in partitions):
            periods = [(*series, days.first) for series, days in partitions]
        else:
            columns = [*self.layout.series, self.layout.start]
            periods = self.table.read(segments).select(*columns).distinct().collect()
        return _filter_slices_by_periods(self.layout, slices, periods)

    def _swap(
        self, base: Version, target_slices: Sequence[Slice], staged: list[Segment]
    ) -> None:
        overlapping = self._matching(base, target_slices, DayRange.overlaps)
        partially_covered = overlapping - self._matching(
            base, target_slices, DayRange.covers
        )
        if partially_covered:
            retained_df = self.table.read(partially_covered).where(
                ~self.layout.inside(target_slices)
            )
            staged = staged + self.table.stage(retained_df, gathered=True)
        if staged or overlapping:
            self.table.publish(base, add=staged, remove=overlapping)

    def _matching(
        self, version: Version, slices: Sequence[Slice], predicate
    ) -> set[Segment]:
        targets = [
            (self.layout.series_of(slice_), slice_.whole_periods) for slice_ in slices
        ]
        partitions = {segment: _place(segment) for segment in version.pieces}
        return {
            segment
            for segment, (series, days) in partitions.items()
            if any(
                series == target and predicate(periods, days)
                for target, periods in targets
            )
        }


def _place(segment: Segment) -> tuple[tuple[str, ...], DayRange]:
    *series, date_suffix = segment.partition.split("_")
    return tuple(series), get_partition_day_range(date_suffix)


def _filter_slices_by_periods(
    layout: TableLayout, slices: Sequence[Slice], periods: list[tuple]
) -> list[Slice]:
    """Return the slices containing any of the periods, given as ``(*series, start_date)``."""
    return [
        slice_
        for slice_ in slices
        if any(
            layout.series_of(slice_) == tuple(series)
            and slice_.days.first <= start <= slice_.days.last
            for *series, start in periods
        )
    ]


class DatabaseStore:
    """A ``PeriodStore`` backed by a database table.

    Executors write to a staging table; one transaction then deletes old rows and inserts new ones.
    """

    def __init__(self, database: Database, table: str, layout: TableLayout):
        self.layout = layout
        self._database = database
        self._table = table
        self._series = ", ".join(f'"{name}"' for name in layout.series)
        # Spark maps strings to CLOB or TEXT by default, which some databases cannot compare.
        self._types = ", ".join(f"{name} VARCHAR(16)" for name in layout.series)
        database.create_table(
            table, empty_frame(database.spark, layout.schema), self._types
        )

    def read(self, slices: Sequence[Slice] | None = None) -> DataFrame:
        schema = empty_frame(self._database.spark, self.layout.schema).schema
        query = f"SELECT * FROM {self._table}"
        start_col = self.layout.start
        if ranges := merge_ranges(slice_.days for slice_ in slices or ()):
            # Push down the filter so JDBC partition bounds span only the requested dates.
            first, last = ranges[0].first, ranges[-1].last
            query += (
                f" WHERE \"{start_col}\" BETWEEN {{d '{first}'}} AND {{d '{last}'}}"
            )
        raw_df = self._database.read_query(query, split_by=start_col)
        df = raw_df.select(*[col(f.name).cast(f.dataType) for f in schema])
        return df if slices is None else df.where(self.layout.inside(slices))

    def marks(self) -> DataFrame:
        return self._database.read_query(
            f'SELECT {self._series}, MAX("{self.layout.end}") AS "mark" '
            f"FROM {self._table} GROUP BY {self._series}"
        )

    def append(self, df: DataFrame) -> None:
        """Append only the periods that are not yet in the table, making reruns idempotent."""
        existing_df = self._periods(self._table)
        self.replace(
            df.join(broadcast(existing_df), existing_df.columns, "left_anti"), []
        )

    def replace(
        self, df: DataFrame, slices: Sequence[Slice], may_empty: bool = False
    ) -> list[Slice]:
        columns = self.layout.columns
        with self._database.staged(
            df.select(*columns), self._table, self._types
        ) as staging_table:
            target_slices = list(slices)
            if not may_empty:
                target_slices = _filter_slices_by_periods(
                    self.layout, slices, self._periods(staging_table).collect()
                )
            insert = self._database.copy_statement(staging_table, self._table, columns)
            self._database.execute([*map(self._delete, target_slices), insert])
        return target_slices

    def delete(self, slices: Sequence[Slice]) -> None:
        self._database.execute([self._delete(slice_) for slice_ in slices])

    def _periods(self, table: str) -> DataFrame:
        """Return distinct series and period start dates. The calendar bounds the result size."""
        columns = f'{self._series}, "{self.layout.start}"'
        return self._database.read_query(f"SELECT DISTINCT {columns} FROM {table}")

    def _delete(self, slice_: Slice) -> Statement:
        conditions = [f'"{name}" = ?' for name in self.layout.series]
        conditions.append(f'"{self.layout.start}" BETWEEN ? AND ?')
        days = slice_.whole_periods
        params = (*self.layout.series_of(slice_), days.first, days.last)
        return f"DELETE FROM {self._table} WHERE {' AND '.join(conditions)}", params
