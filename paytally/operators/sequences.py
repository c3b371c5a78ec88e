"""Window functions over ordered groups, where a skewed group may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from paytally.operators.joins import find_hot_keys
from paytally.session import materialize


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot-key rows. The latter is None if no key is hot."""
    # Join on a struct to make the join null-safe, so null keys form their own group.
    group_key = struct(*keys).alias("_group")
    hot_keys = materialize(find_hot_keys(df, keys).select(group_key))
    if hot_keys.isEmpty():
        return df, None

    def join_hot_keys(how: str) -> DataFrame:
        return (
            df.select("*", group_key)
            .join(broadcast(hot_keys), "_group", how)
            .drop("_group")
        )

    return join_hot_keys("left_anti"), join_hot_keys("left_semi")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Regular groups use plain windows and are shuffled once, however many operations follow. Hot
    groups are range-partitioned into chunks of similar size. The window is evaluated per chunk and
    then combined with the carry-over from preceding chunks. Both paths give the same results.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    chunked: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect and chunk the hot groups. Materialize ``df`` first if it is costly to compute."""
        regular_df, hot_df = split_by_hot_keys(df, keys)
        if hot_df is None:
            return cls(tuple(keys), tuple(order), regular_df, None)
        # Range boundaries come from a random sample, so materialize to keep the chunk IDs stable.
        chunked_df = hot_df.repartitionByRange(*keys, *order).withColumn(
            "_chunk", spark_partition_id()
        )
        return cls(tuple(keys), tuple(order), regular_df, materialize(chunked_df))

    def with_running_sums(self, **values: Column) -> "OrderedGroups":
        """Add a per-group running sum of each non-null value, including the current row."""

        def build_running_sums(window: WindowSpec) -> dict[str, Column]:
            running_window = window.orderBy(*self.order).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return {
                name: F.sum(value).over(running_window)
                for name, value in values.items()
            }

        carry_window = self._earlier_chunks(asc)
        return self._extend(
            build_running_sums,
            carried={
                name: F.sum(F.sum(value)).over(carry_window)
                for name, value in values.items()
            },
            combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def with_previous(self, **values: Column) -> "OrderedGroups":
        """Add the last non-null value of each expression before the current row."""
        return self._with_nearest(values, asc, max_by)

    def with_next(self, **values: Column) -> "OrderedGroups":
        """Add the first non-null value of each expression after the current row."""
        return self._with_nearest(values, desc, min_by)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, so that subsequent operations only see those matching ``condition``."""
        chunked_df = None if self.chunked is None else self.chunked.where(condition)
        return replace(
            self, ordinary=self.ordinary.where(condition), chunked=chunked_df
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.chunked is None:
            return self.ordinary
        return self.ordinary.unionByName(self.chunked.drop("_chunk"))

    def _with_nearest(
        self, values: dict[str, Column], direction: Callable, last_by: Callable
    ) -> "OrderedGroups":
        def build_nearest_values(window: WindowSpec) -> dict[str, Column]:
            ordered_window = window.orderBy(*map(direction, self.order))
            preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: last(value, True).over(preceding_window)
                for name, value in values.items()
            }

        def build_carry(value: Column) -> Column:
            last_in_chunk = last_by(value, when(value.isNotNull(), struct(*self.order)))
            return last(last_in_chunk, True).over(self._earlier_chunks(direction))

        return self._extend(
            build_nearest_values,
            {name: build_carry(value) for name, value in values.items()},
            coalesce,
        )

    def _earlier_chunks(self, direction: Callable) -> WindowSpec:
        chunk_window = Window.partitionBy(*self.keys).orderBy(direction("_chunk"))
        return chunk_window.rowsBetween(Window.unboundedPreceding, -1)

    def _extend(
        self,
        build_window_cols: Callable[[WindowSpec], dict[str, Column]],
        carried: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        regular_df = self.ordinary.withColumns(
            build_window_cols(Window.partitionBy(*self.keys))
        )
        if self.chunked is None:
            return replace(self, ordinary=regular_df)

        chunk_keys = [*self.keys, "_chunk"]
        join_key = struct(*chunk_keys).alias("_place")
        # Always safe to broadcast: at most one row per hot group plus one per shuffle partition.
        carry_df = (
            self.chunked.groupBy(*chunk_keys)
            .agg(*[value.alias(name) for name, value in carried.items()])
            .select(join_key, struct(*carried).alias("_carry"))
        )
        chunked_df = (
            self.chunked.withColumns(build_window_cols(Window.partitionBy(*chunk_keys)))
            .select("*", join_key)
            .join(broadcast(carry_df), "_place", "left")
            .withColumns(
                {name: combine(col(name), col("_carry")[name]) for name in carried}
            )
            .drop("_place", "_carry")
        )
        return replace(self, ordinary=regular_df, chunked=chunked_df)
