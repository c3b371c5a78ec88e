"""Group aggregation and ranking that tolerate arbitrary key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from paytally.operators.joins import attach, split_by_key_filter
from paytally.session import materialize_as_table


def aggregate_duplicate_groups(
    df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Materialize ``group_size`` and the ``aggregates`` for each key that occurs more than once."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(key).agg(count("*").alias("group_size"), *agg_exprs)
    return materialize_as_table(groups.where("group_size > 1"))


def get_rows_with_duplicate_keys(
    df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the columns of ``aggregate_duplicate_groups``.

    Groups are partially aggregated before the shuffle, aggregates for hot keys are joined back with
    a bounded broadcast, and rows with unique keys are filtered out map-side. ``df`` is read twice.
    """
    duplicate_groups = aggregate_duplicate_groups(df, key, **aggregates)
    candidates, _ = split_by_key_filter(df, duplicate_groups.select(key))
    return attach(candidates, duplicate_groups, key, "group_size").where(
        "group_size > 1"
    )


def with_rank(
    df: DataFrame, key: str, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each ``key``, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and sorted, so no group has to fit in one partition. A key's ranks in
    each partition are offset by its row count in earlier partitions. The offsets are broadcast, as
    there are no more of them than keys plus partitions; the caller must bound the number of keys.
    """
    numbered = materialize_as_table(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_run": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_count = F.sum(count("*")).over(Window.partitionBy(key).orderBy("_run"))
    offsets = numbered.groupBy(key, "_run").agg(
        (running_count - F.max("_row") - 1).alias("_shift")
    )
    return numbered.join(broadcast(offsets), [key, "_run"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(rank_col)
    )
