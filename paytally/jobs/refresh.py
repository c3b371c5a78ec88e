"""Recompute the trailing periods of a stored table to pick up late-arriving order changes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paytally.operators.diff import diff_rows, patch
from paytally.periods import require_choice
from paytally.plans.refresh import (
    get_lookback_slices,
    get_patchable_measures,
    build_table_rows,
    get_covering_slices,
)
from paytally.rules import DEFAULT_RULES, Rules
from paytally.session import materialize
from paytally.sources.payments import PaymentSource
from paytally.stores.periodic import PeriodStore

logger = logging.getLogger(__name__)

REFRESH_MODES = ("sync", "patch")


def refresh(
    store: PeriodStore,
    source: PaymentSource,
    mode: str = "sync",
    order_types: Sequence[str] | None = None,
    granularities: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Refresh each series' lookback window and return the changed rows with their ``change`` type.

    Only changed periods are written, so a repeated refresh writes nothing.

    Args:
        mode: ``sync`` makes the lookback window match a fresh load. ``patch`` only updates existing
            rows and preserves their ``orders_count``, for consumers that need a fixed set of rows.
    """
    require_choice("mode", mode, REFRESH_MODES)
    layout = store.layout
    selected_slices = layout.slices(
        order_types=order_types, granularities=granularities
    )
    selected_series = set(map(layout.series_of, selected_slices))
    lookback_slices = [
        slice_
        for slice_ in get_lookback_slices(store.marks())
        if layout.series_of(slice_) in selected_series
    ]

    stored_df = store.read(lookback_slices)
    recomputed_df = build_table_rows(layout, source, lookback_slices, rules, history)
    if mode == "sync":
        diff_df = diff_rows(stored_df, recomputed_df, layout.keys)
    else:
        measures = get_patchable_measures(layout)
        diff_df = patch(
            stored_df, recomputed_df, layout.keys, watched=measures, written=measures
        )
    diff_df = materialize(diff_df)

    changes_df = diff_df.where("change IS NOT NULL")
    if stale_slices := get_covering_slices(changes_df, layout):
        replacement_df = diff_df.where(layout.inside(stale_slices)).where(
            "change IS DISTINCT FROM 'delete'"
        )
        store.replace(replacement_df, stale_slices, may_empty=True)
    for slice_ in stale_slices:
        logger.info("%s: refreshed %s", layout.name, slice_)
    return changes_df
