"""Run the jobs on a directory of Parquet tables with the default rules.

Each function starts with no stored table, uses a new path in the session's shared scratch directory
and returns the job's output. Idempotent jobs are rerun to simulate a scheduler retry.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.archive import ImportedArchive, load_archived_cards
from paytally.jobs.backfill import backfill
from paytally.jobs.bursts import BurstLog
from paytally.jobs.conforming import store_conformed
from paytally.jobs.load import load, load_requests, load_scheduled
from paytally.jobs.mirror import OrderMirror
from paytally.jobs.rollups import PayerBatches, PayerSketches
from paytally.jobs.runs import run_summary
from paytally.jobs.validation import ValidatedOrders
from paytally.operators.frames import union_by_name
from paytally.periods import DayRange, Slice
from paytally.plans.refresh import build_table_rows
from paytally.plans.summary import payment_summary
from paytally.session import materialize, new_scratch_path
from paytally.sources.csv_files import CsvExport
from paytally.sources.database import Database, embedded_database
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS, SUMMARY, TableLayout
from paytally.stores.periodic import DatabaseStore, ParquetStore

REPORT_MONTH = DayRange.period(date(2025, 8, 1), "M")
SCHEDULED_DAYS = (date(2025, 8, 29), date(2025, 9, 2), date(2025, 9, 3))


def create_empty_store(source: PaymentSource, layout: TableLayout) -> ParquetStore:
    """Create an empty store in the shared scratch directory."""
    return ParquetStore(
        source.spark, new_scratch_path(source.spark, layout.name), layout
    )


def summary_run(
    spark: SparkSession, input_dir: str, days: DayRange = REPORT_MONTH
) -> DataFrame:
    """Load the same date range twice at daily and monthly granularity and return the summary."""
    source = PaymentSource.from_parquet(spark, input_dir, verify=True)
    store = create_empty_store(source, SUMMARY)
    for _ in range(2):
        run_summary(store, source, days)
    return store.read()


def summary_load_current(
    spark: SparkSession, input_dir: str, run_dates: tuple[date, ...] = SCHEDULED_DAYS
) -> DataFrame:
    """Load each run date along with its last full week and month, and return the summary."""
    source = PaymentSource.from_parquet(spark, input_dir)
    store = create_empty_store(source, SUMMARY)
    for run_date in run_dates:
        load_scheduled(store, source, run_date)
    return store.read()


def summary_load_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Process queued load requests, export the rejected ones to CSV and return the summary."""
    source = PaymentSource.from_parquet(spark, input_dir)
    store = create_empty_store(source, SUMMARY)
    rejected_df = load_requests(store, source, source.table("load_request"))
    CsvExport(spark, f"{store.table.path}/rejected_requests").write(
        rejected_df, ["request_id"]
    )
    return store.read()


def summary_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill and return the full summary, stopping after one step and then resuming."""
    source = PaymentSource.from_parquet(spark, input_dir)
    store = create_empty_store(source, SUMMARY)
    checkpoint_path = f"{store.table.path}/backfill"
    backfill(store, source, checkpoint_path, max_steps=1)
    backfill(store, source, checkpoint_path)
    return store.read()


def summary_csv_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the daily summary twice to the same CSV path and read it back."""
    source = PaymentSource.from_parquet(spark, input_dir)
    daily_df = materialize(payment_summary(source, SUMMARY.slices(granularities=["D"])))
    export = CsvExport(spark, new_scratch_path(spark, "summary_export"))
    for _ in range(2):
        export.write(daily_df, SUMMARY.keys)
    return export.read(SUMMARY.schema.replace(" date,", " string,"))


def database_card_publish(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DayRange = REPORT_MONTH,
) -> DataFrame:
    """Append all payins to a warehouse card table, overwrite one month and return the table.

    The month is computed from current rows. Uses an embedded database if ``database`` is omitted.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            return materialize(
                database_card_publish(spark, input_dir, embedded_db, days)
            )
    snapshot = PaymentSource.from_parquet(spark, input_dir)
    store = DatabaseStore(database, CARDS.name, CARDS)
    store.append(build_table_rows(CARDS, snapshot, [Slice("payin")]))
    load(store, snapshot.current(), [Slice("payin", days=days)])
    return store.read()


def card_bursts(
    spark: SparkSession, input_dir: str, start_date: date = REPORT_MONTH.first
) -> DataFrame:
    """Return H2H order counts per card and exact timestamp, sorted by count descending."""
    burst_log = BurstLog(spark, new_scratch_path(spark, "card_bursts"))
    burst_log.append(PaymentSource.from_parquet(spark, input_dir), DayRange(start_date))
    return burst_log.busiest_first()


def archive_import(spark: SparkSession, input_dir: str) -> DataFrame:
    """Import the payin archive as a typed table with unparseable values flagged."""
    archive = ImportedArchive(spark, new_scratch_path(spark, "archive"))
    archive.replace(PaymentSource.from_parquet(spark, input_dir).table("payin_archive"))
    return archive.typed.read()


def archive_card_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the card table from the payin archive and return it."""
    source = PaymentSource.from_parquet(spark, input_dir)
    store = create_empty_store(source, CARDS)
    load_archived_cards(store, source.table("payin_archive"))
    return store.read()


def source_conform(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform invoices and the payin archive to the invoice schema and report on data quality."""
    source = PaymentSource.from_parquet(spark, input_dir)
    path = new_scratch_path(spark, "conformed")
    input_dfs = {
        "invoice": spark.read.parquet(f"{input_dir}/invoice.parquet"),
        "payin_archive": source.table("payin_archive").withColumnRenamed(
            "order_id", "id"
        ),
    }
    return union_by_name(
        store_conformed(df, name, f"{path}/{name}") for name, df in input_dfs.items()
    )


def order_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all rule violations for each quarantined invoice or payout attempt."""
    validated_orders = ValidatedOrders(spark, new_scratch_path(spark, "validated"))
    validated_orders.check(PaymentSource.from_parquet(spark, input_dir, verify=True))
    return validated_orders.violations()


def merge_partial_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum order counts per payer across monthly batches, after writing the latest batch twice."""
    source = PaymentSource.from_parquet(spark, input_dir)
    batches = PayerBatches(spark, new_scratch_path(spark, "payer_batches"))
    if updated_ranges := batches.update(source):
        batches.store(source, DayRange(updated_ranges[-1].last))
    return batches.totals()


def approx_user_count_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct payers per client by day, week and month from stored daily sketches."""
    sketches = PayerSketches(spark, new_scratch_path(spark, "payer_sketches"))
    sketches.store(PaymentSource.from_parquet(spark, input_dir))
    return sketches.estimates()


def invoice_merge_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the invoice mirror after merging its change log twice."""
    return _build_and_read_mirror(
        PaymentSource.from_parquet(spark, input_dir), "invoice"
    )


def payout_merge_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the payout attempt mirror after merging its change log twice."""
    return _build_and_read_mirror(
        PaymentSource.from_parquet(spark, input_dir), "withdraw_engine"
    )


def _build_and_read_mirror(source: PaymentSource, table_name: str) -> DataFrame:
    mirror = OrderMirror(
        source.spark, new_scratch_path(source.spark, table_name), table_name
    )
    mirror.seed(source.table(table_name))
    for _ in range(2):
        mirror.merge(source.table(f"{table_name}_change"))
    return mirror.read()
