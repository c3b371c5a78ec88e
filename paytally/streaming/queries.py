"""Entry points that run the streaming jobs on a folder of Parquet tables with the default rules.

Each function starts its job in a new scratch path under the session's shared folder, processes all
available files, and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from paytally.session import new_scratch_path
from paytally.streaming.catalog import open_stream
from paytally.streaming.runner import run_available_now


def stream_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily and monthly summary, updated incrementally from both change logs."""
    return _run_stream_and_read(spark, "summary", source_dir)


def stream_card_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the card table, updated incrementally from both change logs."""
    return _run_stream_and_read(spark, "cards", source_dir)


def stream_change_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated invoice changes, ingested into daily partitions."""
    return _run_stream_and_read(spark, "landed-changes", source_dir)


def stream_invoice_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incoming H2H invoices enriched with dimension names and issuer."""
    return _run_stream_and_read(spark, "enriched-invoices", source_dir)


def stream_payer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payer's running order count and cluster."""
    return _run_stream_and_read(spark, "payer-clusters", source_dir)


def stream_payer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payer's activity sessions."""
    return _run_stream_and_read(spark, "payer-sessions", source_dir)


def stream_card_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return alerts for cards with three or more H2H orders in a one-minute tumbling window."""
    return _run_stream_and_read(spark, "burst-alerts", source_dir)


def stream_payin_payout_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payout attempts to a card that made a payin in the preceding hour."""
    return _run_stream_and_read(spark, "payin-payout-matches", source_dir)


def stream_engine_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each engine's success rate and average close time over a sliding one-hour window."""
    return _run_stream_and_read(spark, "engine-health", source_dir)


def stream_stuck_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices that have been unfinished for more than 30 minutes."""
    return _run_stream_and_read(spark, "stuck-invoices", source_dir)


def _run_stream_and_read(spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    job, writer = open_stream(spark, name, source_dir, new_scratch_path(spark, name))
    run_available_now(writer)
    return job.read()
