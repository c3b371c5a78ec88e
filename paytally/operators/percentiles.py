"""Exact percentiles of groups that are too large to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct

from paytally.functions.times import any_of
from paytally.operators.joins import broadcast_if_few_rows


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and nearest-rank percentiles, in columns named like ``p50``.

    ``value_col`` must be a non-null decimal column. The first pass builds a histogram with one bin
    per integer and finds the bins containing the target ranks. The second pass counts each distinct
    value in those bins only. Both passes aggregate map-side before the shuffle, and no window
    partition is larger than a group's bins or one bin's distinct values.
    """
    binned_df = df.select(*keys, value_col, floor(value_col).alias("_bin"))
    join_key = struct(*keys, "_bin").alias("_place")

    def reaches_percentile(rank_col: str, percentile: int) -> str:
        return f"{rank_col} * 100 >= {percentile:d} * size"

    bin_conditions = [
        f"{reaches_percentile('_through', p)} AND NOT {reaches_percentile('_before', p)}"
        for p in percentiles
    ]
    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("_through", F.sum("count").over(group_window.orderBy("_bin")))
        .withColumn("_before", expr("_through - count"))
        .where(any_of(bin_conditions))
        .select(join_key, "size", "_before")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    percentile_exprs = [
        expr(
            f"min(if({reaches_percentile('_position', p)}, {value_col}, NULL)) AS p{p}"
        )
        for p in percentiles
    ]
    return (
        binned_df.select("*", join_key)
        .join(broadcast_if_few_rows(target_bins), "_place")
        .groupBy(*keys, "_bin", "size", "_before", value_col)
        .count()
        .withColumn("_position", col("_before") + F.sum("count").over(bin_window))
        .groupBy(*keys, "size")
        .agg(*percentile_exprs)
    )
