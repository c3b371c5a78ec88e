"""Compute the slices and change sets for a table refresh without writing any data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paytally.functions.measures import round_measures
from paytally.functions.times import by_granularity, lookback_start
from paytally.operators.diff import diff_rows, patch
from paytally.periods import DayRange, Slice, merge_slices
from paytally.plans.cards import card_daily
from paytally.plans.summary import payment_summary
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import SUMMARY, TableLayout


def build_table_rows(
    layout: TableLayout,
    source: PaymentSource,
    slices: Sequence[Slice],
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the summary or card table rows for the given slices, with rounded measures."""
    if layout == SUMMARY:
        df = payment_summary(source, slices, rules, history)
    else:
        df = card_daily(source, slices, rules)
    return df.selectExpr(round_measures(*layout.columns))


def get_table_timezone(layout: TableLayout, rules: Rules) -> str:
    """Return the time zone that defines day boundaries for the summary or card table."""
    return rules.zone if layout == SUMMARY else rules.card_zone


def get_covering_slices(df: DataFrame, layout: TableLayout) -> list[Slice]:
    """Return the minimal list of slices that covers exactly the periods in ``df``.

    Only distinct periods are collected, so the result is bounded by the number of calendar periods.
    """
    periods = (
        _with_granularity(df)
        .select("order_type", "granularity", layout.start)
        .distinct()
    )
    return merge_slices(
        Slice(order_type, granularity, DayRange.period(start_date, granularity))
        for order_type, granularity, start_date in periods.collect()
    )


def _with_granularity(df: DataFrame) -> DataFrame:
    return df if "granularity" in df.columns else df.withColumn("granularity", lit("D"))


def get_patchable_measures(layout: TableLayout) -> list[str]:
    """Return the measures a patch compares and updates. ``orders_count`` is never overwritten."""
    return [name for name in layout.measures if name != "orders_count"]


def with_lookback(watermarks: DataFrame) -> DataFrame:
    """Add ``lookback_start`` based on the watermark (``mark``). Granularity defaults to daily."""
    start = by_granularity(lookback_start, "mark")
    return _with_granularity(watermarks).withColumn("lookback_start", start)


def get_lookback_slices(watermarks: DataFrame) -> list[Slice]:
    """Return the lookback slice for each series, given one watermark (``mark``) row per series."""
    return [
        Slice(row.order_type, row.granularity, DayRange(row.lookback_start, row.mark))
        for row in with_lookback(watermarks).collect()
    ]


def count_lookback_rows(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the watermark, lookback start and lookback window row count for each series."""
    periods = df.groupBy(
        *layout.series, col(layout.start).alias("first"), col(layout.end).alias("last")
    ).count()
    watermarked = periods.withColumn(
        "mark", F.max("last").over(Window.partitionBy(*layout.series))
    )
    return (
        with_lookback(watermarked)
        .where(col("first") >= col("lookback_start"))
        .groupBy("order_type", "granularity", "mark", "lookback_start")
        .agg(F.sum("count").alias("stored_rows"))
    )


def compute_sync_changes(
    target: DataFrame, source: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the labelled inserts, updates and deletes that make ``target`` match ``source``."""
    return diff_rows(target, source, layout.keys).where("change IS NOT NULL")


def compute_patch_changes(
    target: DataFrame, source: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the ``source`` version of each ``target`` row that a patch would update."""
    patched = patch(
        target, source, layout.keys, get_patchable_measures(layout), layout.measures
    )
    return patched.where("change IS NOT NULL").select(*layout.columns)
