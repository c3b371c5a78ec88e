"""Backfill the full history of a stored table in resumable steps."""

import logging
from datetime import date
from itertools import batched, islice

from paytally.functions.times import to_local_date, period_start
from paytally.jobs.load import load
from paytally.periods import DayRange, merge_ranges
from paytally.plans.extracts import union_all_orders
from paytally.plans.payers import compute_payer_history
from paytally.plans.refresh import get_table_timezone
from paytally.rules import DEFAULT_RULES, Rules
from paytally.session import materialize
from paytally.sources.files import Folder
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import SUMMARY
from paytally.stores.periodic import PeriodStore

logger = logging.getLogger(__name__)


def backfill(
    store: PeriodStore,
    source: PaymentSource,
    checkpoint_path: str,
    months_per_step: int = 6,
    max_steps: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Load the months that have orders but no checkpoint, and return the months loaded.

    A month is checkpointed in the ``checkpoint_path`` directory once all overlapping periods are
    stored. If the job stops between the write and the checkpoint, the next run simply overwrites
    those periods. The source's latest month may still receive orders, so it is reloaded on every
    run and never checkpointed.

    Args:
        max_steps: Stop after this many steps, for instance to fit a maintenance window.
    """
    layout = store.layout
    checkpoint_dir = Folder(source.spark, checkpoint_path)
    completed_months = set(checkpoint_dir.names())
    month_col = period_start(
        to_local_date("created_at", get_table_timezone(layout, rules)), "M"
    )
    months = (
        union_all_orders(source, "created_at")
        .select(month_col)
        .dropna()
        .distinct()
        .collect()
    )
    pending_months = sorted(
        month for (month,) in months if month.isoformat() not in completed_months
    )
    steps = list(islice(batched(pending_months, months_per_step), max_steps))
    logger.info(
        "%s: %d of %d months are still to load",
        layout.name,
        len(pending_months),
        len(months),
    )

    history = None
    if layout == SUMMARY and len(steps) > 1:
        history = materialize(compute_payer_history(source.invoices, rules))
    for step in steps:
        ranges = merge_ranges(DayRange.period(month, "M") for month in step)
        slices = [slice_ for days in ranges for slice_ in layout.slices(days)]
        load(store, source, slices, rules, history)
        for month in step:
            if month < max(months)[0]:
                checkpoint_dir.create_text(month.isoformat(), "")
    return [month for step in steps for month in step]
