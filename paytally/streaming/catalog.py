"""Registry that builds streaming jobs by name over a folder of Parquet tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paytally.periods import require_choice
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.sizing import DEFAULT_SIZING, PartitionSizing
from paytally.streaming.cards import BurstAlerts, PayinPayoutMatches
from paytally.streaming.landing import EnrichedInvoices, ChangeLogIngestion
from paytally.streaming.operations import EngineHealth, StuckInvoices
from paytally.streaming.payers import LivePayerClusters, PayerSessions
from paytally.streaming.refresh import LiveCards, LiveSummary
from paytally.streaming.runner import read_stream

# Source tables for each stream.
STREAMS = {
    "summary": ("invoice_change", "withdraw_engine_change"),
    "cards": ("invoice_change", "withdraw_engine_change"),
    "landed-changes": ("invoice_change",),
    "stuck-invoices": ("invoice_change",),
    "enriched-invoices": ("invoice",),
    "payer-clusters": ("invoice",),
    "payer-sessions": ("invoice",),
    "engine-health": ("invoice",),
    "burst-alerts": ("invoice",),
    "payin-payout-matches": ("invoice", "withdraw_engine"),
}


class StreamJob(Protocol):
    """Common interface for streaming jobs."""

    def follow(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps the output table up to date. The caller starts it."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def publish_as(self, name: str) -> None:
        """Register the output table in the Spark catalog, kept up to date after every batch."""


def open_stream(
    spark: SparkSession,
    name: str,
    source_dir: str,
    path: str,
    rules: Rules = DEFAULT_RULES,
    sizing: PartitionSizing = DEFAULT_SIZING,
) -> tuple[StreamJob, DataStreamWriter]:
    """Return the job, which stores its tables under ``path``, and its writer for ``source_dir``."""
    job = open_job(spark, name, source_dir, path, rules, sizing)
    return job, job.follow(
        *[read_stream(spark, source_dir, table) for table in STREAMS[name]]
    )


def open_job(
    spark: SparkSession,
    name: str,
    source_dir: str,
    path: str,
    rules: Rules = DEFAULT_RULES,
    sizing: PartitionSizing = DEFAULT_SIZING,
) -> StreamJob:
    """Return the ``open_stream`` job without its writer, for reading. Nothing is written."""
    require_choice("stream", name, tuple(STREAMS))
    source = PaymentSource.from_parquet(spark, source_dir)
    match name:
        case "summary":
            return LiveSummary(source, path, rules, sizing)
        case "cards":
            return LiveCards(source, path, rules, sizing)
        case "landed-changes":
            return ChangeLogIngestion(spark, path)
        case "stuck-invoices":
            return StuckInvoices(source.invoices, path, sizing=sizing)
        case "enriched-invoices":
            return EnrichedInvoices(source, path, rules)
        case "payer-clusters":
            return LivePayerClusters(spark, path, rules, sizing)
        case "payer-sessions":
            return PayerSessions(spark, path, sizing=sizing)
        case "engine-health":
            return EngineHealth(spark, path)
        case "burst-alerts":
            return BurstAlerts(source, path, rules=rules, sizing=sizing)
        case "payin-payout-matches":
            return PayinPayoutMatches(source, path, sizing)
