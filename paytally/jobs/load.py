"""Compute selected periods of the summary or card table and overwrite the stored ones."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from paytally.periods import DayRange, Slice, scheduled_period
from paytally.plans.refresh import build_table_rows
from paytally.plans.requests import validate_requests, get_requested_slices
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.periodic import PeriodStore

logger = logging.getLogger(__name__)


def load(
    store: PeriodStore,
    source: PaymentSource,
    slices: Sequence[Slice],
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> list[Slice]:
    """Overwrite every period that overlaps the slices, in a single pass and a single commit.

    Periods are always recomputed in full. Returns the replaced slices, which exclude those with
    no orders.
    """
    full_slices = [slice_.widened() for slice_ in store.layout.checked(slices)]
    replaced_slices = store.replace(
        build_table_rows(store.layout, source, full_slices, rules, history), full_slices
    )
    for slice_ in full_slices:
        if slice_ in replaced_slices:
            logger.info("%s: loaded %s", store.layout.name, slice_)
        else:
            logger.warning(
                "%s: no orders for %s; left as stored", store.layout.name, slice_
            )
    return replaced_slices


def load_scheduled(
    store: PeriodStore,
    source: PaymentSource,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> list[Slice]:
    """Load the ``as_of`` day and, if the table supports them, the last full week and month."""
    slices = [
        Slice(
            slice_.order_type,
            slice_.granularity,
            scheduled_period(as_of, slice_.granularity),
        )
        for slice_ in store.layout.slices()
    ]
    return load(store, source, slices, rules, history)


def catch_up(
    store: PeriodStore,
    source: PaymentSource,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> list[Slice]:
    """Load each series from its last stored (possibly incomplete) period through ``run_date``."""
    layout = store.layout
    watermarks = {tuple(row[:-1]): row.mark for row in store.marks().collect()}
    pending_slices = [
        Slice(
            slice_.order_type,
            slice_.granularity,
            DayRange(watermarks.get(layout.series_of(slice_), date.min), run_date),
        )
        for slice_ in layout.slices()
    ]
    return load(store, source, pending_slices, rules)


def load_requests(
    store: PeriodStore,
    source: PaymentSource,
    requests_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process valid requests in one load and return the rejected ones with their ``verdict``."""
    load(store, source, get_requested_slices(requests_df), rules)
    return (
        validate_requests(requests_df)
        .where("verdict <> 'ok'")
        .select(*requests_df.columns, "verdict")
    )
