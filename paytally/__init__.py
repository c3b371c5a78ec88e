"""Payment analytics on Apache Spark: summaries, card totals, refresh jobs, streams and models."""

from paytally.jobs.load import load
from paytally.jobs.nightly import run_night
from paytally.jobs.refresh import refresh
from paytally.jobs.runs import run_cards, run_summary
from paytally.periods import DayRange, Slice
from paytally.plans.cards import card_daily
from paytally.plans.summary import payment_summary
from paytally.rules import Rules
from paytally.session import build_session
from paytally.sources.database import Database
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import DatabaseStore, ParquetStore

__version__ = "0.2.0"

__all__ = [
    "CARDS",
    "SUMMARY",
    "Database",
    "DatabaseStore",
    "DayRange",
    "ParquetStore",
    "PaymentSource",
    "Rules",
    "Slice",
    "build_session",
    "card_daily",
    "load",
    "payment_summary",
    "refresh",
    "run_cards",
    "run_night",
    "run_summary",
]
