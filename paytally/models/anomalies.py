"""Anomaly detection on daily card activity."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, ln

from paytally.operators.joins import broadcast_if_few_rows
from paytally.operators.sequences import OrderedGroups
from paytally.session import materialize
from paytally.stores.layouts import CARDS

# Fraud signals. For each, a larger value is more suspicious.
_SIGNALS = {
    "many_orders": "orders_count",
    "many_rejects": "orders_count - success_orders_count",
    "large_amounts": "abs(amount_sum) / greatest(orders_count, 1)",
    "slow_closing": "coalesce(avg_close_time, 0)",
}
_PEER_GROUP_KEYS = ["order_type", "currency"]
_BINS_PER_DOUBLING = 4


def find_anomalous_card_days(card_days: DataFrame, one_in: int = 500) -> DataFrame:
    """Rank card days by anomaly score and return the top ``1 / one_in`` (at least one row)."""
    scored = materialize(score_card_days(card_days))
    # Scores sum a few logarithms, so there are few integer buckets. Rank only rows in the top ones.
    histogram = sorted(
        scored.groupBy(floor("anomaly_score")).count().collect(), reverse=True
    )
    top_n = max(1, sum(count for _, count in histogram) // one_in)
    cumulative_counts = zip(histogram, accumulate(count for _, count in histogram))
    threshold = next(
        (score for (score, _), total in cumulative_counts if total >= top_n), 0
    )
    candidates = scored.where(col("anomaly_score") >= threshold).selectExpr(
        "*", "0 AS queue", "-anomaly_score AS commonness"
    )
    return (
        OrderedGroups.of(
            materialize(candidates), ["queue"], ["commonness", *CARDS.keys]
        )
        .with_running_sums(anomaly_rank=lit(1))
        .rows()
        .where(col("anomaly_rank") <= top_n)
        .select("anomaly_rank", *scored.columns)
    )


def score_card_days(card_days: DataFrame) -> DataFrame:
    """Add an ``anomaly_score`` and its ``main_reason`` to every row of the card table.

    The baseline is a histogram of each signal per order type and currency. A value's surprisal is
    the negative log of its empirical upper-tail probability, and a day's score is the sum of its
    signals' surprisals. See Li et al., "ECOD: Unsupervised Outlier Detection Using
    Empirical Cumulative Distribution Functions" (2022).
    """
    bin_exprs = [
        f"int({_BINS_PER_DOUBLING} * log2(1 + greatest({expr}, 0))) AS {name}"
        for name, expr in _SIGNALS.items()
    ]
    binned = materialize(card_days.selectExpr("*", *bin_exprs))
    surprisal_exprs = [f"{name}_surprise[{name}] AS {name}" for name in _SIGNALS]
    reason_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in _SIGNALS)
    return (
        binned.join(
            broadcast_if_few_rows(_build_surprisal_tables(binned)), _PEER_GROUP_KEYS
        )
        .selectExpr(*CARDS.columns, *surprisal_exprs)
        .selectExpr(
            *CARDS.columns,
            f"{' + '.join(_SIGNALS)} AS anomaly_score",
            f"CASE greatest({', '.join(_SIGNALS)}) {reason_clauses} END AS main_reason",
        )
    )


def _build_surprisal_tables(binned: DataFrame) -> DataFrame:
    """Build a bin-to-surprisal map (a few hundred entries) for each peer group and signal."""
    signal_window = Window.partitionBy(*_PEER_GROUP_KEYS, "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("bin")))
    surprisal_maps = [
        F.expr(
            f"map_from_entries(collect_list((bin, surprise)) FILTER (WHERE signal = '{name}'))"
        ).alias(f"{name}_surprise")
        for name in _SIGNALS
    ]
    return (
        binned.unpivot(_PEER_GROUP_KEYS, list(_SIGNALS), "signal", "bin")
        .groupBy(*_PEER_GROUP_KEYS, "signal", "bin")
        .count()
        .withColumn("surprise", ln(F.sum("count").over(signal_window) / tail_count))
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(*surprisal_maps)
    )
