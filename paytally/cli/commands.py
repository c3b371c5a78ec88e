"""CLI subcommands. Each handler maps its parsed options to a library call."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import SparkSession

from paytally.cli.options import (
    DATE_ARG_KWARGS,
    VIEW,
    add_history,
    add_output,
    add_rules,
    add_sizing,
    add_source,
    add_store,
    deliver,
    load_payer_history,
    build_rules,
    build_sizing,
    build_source,
    build_store,
)
from paytally.jobs.archive import ImportedArchive, load_archived_cards
from paytally.jobs.audit import audit_summary, repair_drift, repair_summary
from paytally.jobs.backfill import backfill
from paytally.jobs.bursts import BurstLog
from paytally.jobs.conforming import store_conformed
from paytally.jobs.lake import copy_to_lake
from paytally.jobs.load import catch_up, load_requests, load_scheduled
from paytally.jobs.mirror import OrderMirror
from paytally.jobs.nightly import run_night
from paytally.jobs.refresh import REFRESH_MODES, refresh
from paytally.jobs.runs import MODES, run_cards, run_summary
from paytally.jobs.validation import ValidatedOrders
from paytally.models import queries as model_queries
from paytally.periods import GRANULARITIES, DayRange
from paytally.plans import queries as plan_queries
from paytally.plans.payers import count_listed_payer_orders
from paytally.reports import queries as report_queries
from paytally.sources.csv_files import CsvExport, read_payer_ids
from paytally.sources.schemas import ORDER_TABLES, SCHEMAS
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import ParquetStore
from paytally.streaming.catalog import STREAMS, open_job, open_stream
from paytally.streaming.runner import run_available_now

REPORTS = {
    name: function
    for module in (plan_queries, report_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _summary(spark: SparkSession, options: Namespace) -> None:
    """Load a date range into the summary table."""
    source = build_source(spark, options)
    run_summary(
        build_store(spark, options),
        source,
        DayRange(*options.days),
        options.modes,
        options.granularities,
        options.order_types,
        build_rules(options),
        load_payer_history(source, options),
    )


def _cards(spark: SparkSession, options: Namespace) -> None:
    """Refresh the card table's trailing month, then load today."""
    run_cards(
        build_store(spark, options),
        build_source(spark, options),
        options.today,
        options.modes,
        options.order_types,
        build_rules(options),
        CsvExport(spark, options.export) if options.export else None,
    )


def _scheduled(spark: SparkSession, options: Namespace) -> None:
    """Load today and, for the summary, the last full week and month."""
    store = build_store(spark, options)
    source = build_source(spark, options)
    load_scheduled(
        store,
        source,
        options.today,
        build_rules(options),
        load_payer_history(source, options),
    )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load a table from its last stored period through today."""
    catch_up(
        build_store(spark, options),
        build_source(spark, options),
        options.today,
        build_rules(options),
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute a table's trailing periods to pick up late-arriving changes."""
    store = build_store(spark, options)
    source = build_source(spark, options)
    history = load_payer_history(source, options)
    changes = refresh(
        store, source, options.mode, rules=build_rules(options), history=history
    )
    changes.groupBy("change").count().show()


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """Merge the day's changes, then refresh and load the daily summary and the card table."""
    sizing, stores = build_sizing(options), []
    for layout in (SUMMARY, CARDS):
        stores.append(
            ParquetStore(spark, f"{options.to}/{layout.name}", layout, sizing)
        )
        if options.publish_in:
            stores[-1].publish_as(f"{options.publish_in}.{layout.name}")
    source = build_source(spark, options).snapshot
    mirror_path = f"{options.to}/orders"
    run_night(*stores, source, mirror_path, options.today, build_rules(options), sizing)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """List summary periods, regardless of age, that differ from a fresh load."""
    store = build_store(spark, options)
    source = build_source(spark, options)
    audit_args = (
        store,
        source,
        build_rules(options),
        DayRange(*options.days),
        options.thorough,
    )
    if options.repair:
        repair_summary(*audit_args)
    deliver(audit_summary(*audit_args), options)


def _repair_drift(spark: SparkSession, options: Namespace) -> None:
    """Reload summary periods for payers that the change log moves to another cluster."""
    snapshot = build_source(spark, options).snapshot
    repair_drift(
        build_store(spark, options), snapshot, snapshot.current(), build_rules(options)
    )


def _conform(spark: SparkSession, options: Namespace) -> None:
    """Conform Parquet input to a table's declared schema, write it, and report mismatches."""
    df = spark.read.parquet(options.delivery)
    deliver(store_conformed(df, options.delivery, options.to, options.schema), options)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill all history, resuming from saved progress after an interruption."""
    store = build_store(spark, options)
    source = build_source(spark, options)
    backfill(
        store,
        source,
        options.progress,
        options.months_per_step,
        rules=build_rules(options),
    )


def _requests(spark: SparkSession, options: Namespace) -> None:
    """Process queued load requests and report the rejected ones."""
    store = build_store(spark, options)
    source = build_source(spark, options)
    deliver(
        load_requests(
            store, source, source.table("load_request"), build_rules(options)
        ),
        options,
    )


def _delete(spark: SparkSession, options: Namespace) -> None:
    """Delete stored periods that fall entirely within a date range."""
    store = build_store(spark, options)
    store.delete(store.layout.slices(DayRange(*options.days), [options.order_type]))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a table as CSV sorted by key, and print the output directory."""
    store = build_store(spark, options)
    print(CsvExport(spark, options.to).write(store.read(), store.layout.keys))


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Import the text dumps and load the dates they cover into the card table."""
    raw_df = build_source(spark, options).table("payin_archive")
    ImportedArchive(spark, options.to).replace(raw_df)
    load_archived_cards(build_store(spark, options), raw_df, build_rules(options))


def _payer_counts(spark: SparkSession, options: Namespace) -> None:
    """Count orders for the payers listed in a CSV file."""
    invoices = build_source(spark, options).invoices
    payer_ids = read_payer_ids(spark, options.payers)
    deliver(
        count_listed_payer_orders(invoices, payer_ids, build_rules(options)), options
    )


def _bursts(spark: SparkSession, options: Namespace) -> None:
    """Append orders grouped by card and timestamp to the burst log."""
    burst_log = BurstLog(spark, options.to)
    burst_log.append(
        build_source(spark, options), DayRange(*options.days), build_rules(options)
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate all orders and split them into clean and quarantined sets."""
    validated = ValidatedOrders(spark, options.to)
    validated.check(build_source(spark, options))
    validated.violations().groupBy("order_type", "rule").count().show(truncate=False)


def _mirror(spark: SparkSession, options: Namespace) -> None:
    """Merge both change logs into the mirrored order tables."""
    source = build_source(spark, options)
    for name in ORDER_TABLES:
        mirror = OrderMirror(spark, f"{options.to}/{name}", name, build_sizing(options))
        mirror.seed(source.table(name))
        mirror.merge(source.table(f"{name}_change"))


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Copy the source tables to Parquet, partitioned by day."""
    copy_to_lake(build_source(spark, options), options.to)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run an extract, a report or a model."""
    report, source, rules = (
        REPORTS[options.name],
        build_source(spark, options),
        build_rules(options),
    )
    report_params = inspect.signature(report).parameters
    days = DayRange(*options.days) if options.days else None
    if days and not report_params.keys() & {"days", "history"}:
        orders = {
            name: source.created(name, [days], rules.zone) for name in ORDER_TABLES
        }
        source = source.replacing(**orders)
    candidate_kwargs = {"rules": rules, "days": days, "history": days}
    candidate_kwargs |= dict.fromkeys(
        ["cutoff", "month", "loaded_until"], options.cutoff
    )
    kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if value and name in report_params
    }
    deliver(report(spark, source, **kwargs), options)


def _export_stream(spark: SparkSession, options: Namespace) -> None:
    """Write or preview the current rows of a stream's output table."""
    job_args = (build_rules(options), build_sizing(options))
    deliver(
        open_job(spark, options.name, options.source, options.table, *job_args).read(),
        options,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a stream once over all available data, or keep it running on a trigger interval."""
    job, writer = open_stream(
        spark,
        options.name,
        options.source,
        options.to,
        build_rules(options),
        build_sizing(options),
    )
    if options.publish_as:
        job.publish_as(options.publish_as)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _add_days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", nargs=2, required=True, help="first and last day", **DATE_ARG_KWARGS
    )


def _add_optional_days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", nargs=2, default=(), help="first and last day", **DATE_ARG_KWARGS
    )


def _add_today(parser: ArgumentParser) -> None:
    parser.add_argument("--today", required=True, **DATE_ARG_KWARGS)


def _add_target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to", required=True, metavar="FOLDER", help="where the job writes"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed options expose the selected command's handler as ``run``."""
    parser = ArgumentParser(
        "paytally", description="Payment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable, kind: str | None = None
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command)
        if kind:
            add_store(command, kind)
        return command

    command = add_command(
        "summary", _summary, add_source, add_history, _add_days, kind="summary"
    )
    command.add_argument("--modes", nargs="+", choices=MODES, default=["load"])
    command.add_argument(
        "--granularities", nargs="+", choices=GRANULARITIES, default=["D", "M"]
    )
    order_types = SUMMARY.order_types
    command.add_argument(
        "--order-types", nargs="+", choices=order_types, default=order_types
    )

    command = add_command("cards", _cards, add_source, _add_today, kind="cards")
    command.add_argument("--modes", nargs="+", choices=MODES, default=["patch", "load"])
    order_types = CARDS.order_types
    command.add_argument(
        "--order-types", nargs="+", choices=order_types, default=order_types
    )
    command.add_argument(
        "--export", metavar="FOLDER", help="also export the loaded rows as CSV"
    )

    add_command("scheduled", _scheduled, add_store, add_source, add_history, _add_today)
    add_command("catch-up", _catch_up, add_store, add_source, _add_today)

    command = add_command("refresh", _refresh, add_store, add_source, add_history)
    command.add_argument("--mode", choices=REFRESH_MODES, default="sync")

    command = add_command(
        "nightly", _nightly, add_source, _add_today, _add_target, add_sizing
    )
    command.add_argument(
        "--publish-in", metavar="NAMESPACE", help="for views of both tables"
    )

    command = add_command(
        "audit", _audit, add_source, _add_optional_days, add_output, kind="summary"
    )
    command.add_argument(
        "--repair", action="store_true", help="first load such periods again"
    )
    command.add_argument(
        "--thorough", action="store_true", help="recompute every period"
    )
    add_command("repair-drift", _repair_drift, add_source, kind="summary")

    command = add_command("conform", _conform, _add_target, add_output)
    command.add_argument("delivery", metavar="PARQUET")
    command.add_argument("--schema", choices=SCHEMAS, default="invoice")

    command = add_command("backfill", _backfill, add_store, add_source)
    command.add_argument("--progress", required=True, metavar="FOLDER")
    command.add_argument("--months-per-step", type=int, default=6)

    add_command("requests", _requests, add_source, add_output, kind="summary")
    add_command("delete", _delete, add_store, _add_days).add_argument(
        "--order-type", required=True
    )
    add_command("export", _export, add_store, _add_target)
    add_command("archive", _archive, add_source, _add_target, kind="cards")
    add_command("payer-counts", _payer_counts, add_source, add_output).add_argument(
        "payers", metavar="CSV"
    )
    add_command("bursts", _bursts, add_source, _add_days, _add_target)
    add_command("validate", _validate, add_source, _add_target)
    add_command("mirror", _mirror, add_source, _add_target, add_sizing)
    add_command("copy", _copy, add_source, _add_target)

    command = add_command("report", _report, add_source, _add_optional_days, add_output)
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {report.__doc__}" for name, report in REPORTS.items()
    )
    command.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of those below"
    )
    command.add_argument(
        "--cutoff",
        help="for a model, the first day that it predicts",
        **DATE_ARG_KWARGS,
    )

    command = add_command(
        "export-stream", _export_stream, add_rules, add_sizing, add_output
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--source", required=True, metavar="FOLDER")
    command.add_argument(
        "--table", required=True, metavar="FOLDER", help="where the stream writes"
    )

    command = add_command("stream", _stream, add_rules, _add_target, add_sizing)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--source", required=True, metavar="FOLDER")
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    command.add_argument("--publish-as", **VIEW)
    return parser
