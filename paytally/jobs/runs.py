"""Scheduler entry points for the summary and card table jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from paytally.jobs.load import load
from paytally.jobs.refresh import REFRESH_MODES, refresh
from paytally.periods import DayRange, Slice, require_choice
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.csv_files import CsvExport
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import PeriodStore

MODES = ("load", *REFRESH_MODES)


def run_summary(
    store: PeriodStore,
    source: PaymentSource,
    days: DayRange,
    modes: Sequence[str] = ("load",),
    granularities: Sequence[str] = ("D", "M"),
    order_types: Sequence[str] = SUMMARY.order_types,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> None:
    """Run ``modes`` in order, loading ``days`` into the summary or refreshing its lookback window.

    Each step computes all granularities and order types in one pass and commits them together.
    """
    _validate_modes(modes)
    slices = SUMMARY.slices(days, order_types, granularities)
    for mode in modes:
        if mode == "load":
            load(store, source, slices, rules, history)
        else:
            refresh(store, source, mode, order_types, granularities, rules, history)


def run_cards(
    store: PeriodStore,
    source: PaymentSource,
    run_date: date,
    modes: Sequence[str] = ("patch", "load"),
    order_types: Sequence[str] = CARDS.order_types,
    rules: Rules = DEFAULT_RULES,
    export: CsvExport | None = None,
) -> None:
    """Refresh the card table's trailing month and then load ``run_date``, payouts before payins.

    If ``export`` is provided, the loaded rows are also written to it.
    """
    _validate_modes(modes)
    loaded_slices: list[Slice] = []
    for slice_ in CARDS.slices(DayRange(run_date, run_date), order_types):
        for mode in modes:
            if mode == "load":
                loaded_slices += load(store, source, [slice_], rules)
            else:
                refresh(store, source, mode, [slice_.order_type], rules=rules)
    if export and loaded_slices:
        export.write(store.read(loaded_slices), CARDS.keys)


def _validate_modes(modes: Sequence[str]) -> None:
    for mode in modes:
        require_choice("mode", mode, MODES)
