"""Sessionization: grouping events into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from paytally.functions.times import epoch_seconds, seconds


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart.

    An interval runs from ``session_start`` to ``session_end``. It may be a single event or an
    existing session, so sessions can be extended incrementally. ``aggregates`` are applied in two
    stages and must be able to re-aggregate their own output, as sum, min and max can.

    Intervals that start in the same ``gap_seconds``-wide time bucket always share a session. They
    are pre-aggregated before the shuffle, so the window sees one row per bucket even for hot keys.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *aggregates,
    ]
    time_bucket = floor(epoch_seconds("session_start") / gap_seconds)
    bucketed_df = intervals.groupBy(*keys, time_bucket.alias("_slot")).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > previous_end + seconds(gap_seconds)
    return (
        bucketed_df.withColumn("_after_pause", is_new_session)
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
