"""Shared CLI options: ``add_*`` functions register them and the other helpers consume them."""

import tomllib
from argparse import ArgumentParser, Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.rollups import PayerBatches
from paytally.periods import DayRange
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.csv_files import write_csv
from paytally.sources.database import Database
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS, SUMMARY
from paytally.stores.periodic import DatabaseStore, ParquetStore, PeriodStore
from paytally.stores.sizing import DATE_SPANS, DEFAULT_SIZING, PartitionSizing

LAYOUTS = {"summary": SUMMARY, "cards": CARDS}
DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
VIEW = {
    "metavar": "NAME",
    "help": "show the live rows under this name in Spark's catalog",
}


def add_source(parser: ArgumentParser) -> None:
    """Add options for the source tables and business rules."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="folder of <table>.parquet"
    )
    source_group.add_argument(
        "--source-catalog", metavar="NAMESPACE", help="in Spark's catalog"
    )
    source_group.add_argument(
        "--source-database", metavar="TOML", help="connection file"
    )
    parser.add_argument(
        "--apply-changes", action="store_true", help="apply the change logs first"
    )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="read missing columns and bad values as null",
    )
    add_rules(parser)


def build_source(spark: SparkSession, options: Namespace) -> PaymentSource:
    lenient = options.lenient
    if options.source:
        source = PaymentSource.from_parquet(
            spark, options.source, verify=True, lenient=lenient
        )
    elif options.source_catalog:
        source = PaymentSource.from_catalog(spark, options.source_catalog, lenient)
    else:
        source = PaymentSource.from_database(
            *_read_connection_config(spark, options.source_database), lenient
        )
    return source.current() if options.apply_changes else source


def add_history(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payer-batches",
        metavar="FOLDER",
        help="keep monthly payer counts here instead of recounting all history",
    )


def load_payer_history(source: PaymentSource, options: Namespace) -> DataFrame | None:
    """Update and return the persisted payer counts, or None if ``--payer-batches`` is not set."""
    if not options.payer_batches:
        return None
    batches = PayerBatches(source.spark, options.payer_batches, build_rules(options))
    batches.update(source)
    return batches.totals()


def add_rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zone", default=DEFAULT_RULES.zone, help="zone of the summary's days"
    )
    parser.add_argument(
        "--history-start", default=DEFAULT_RULES.history.first, **DATE_ARG_KWARGS
    )
    parser.add_argument(
        "--payout-clients",
        type=int,
        nargs="+",
        default=DEFAULT_RULES.payout_clients,
        metavar="ID",
    )


def build_rules(options: Namespace) -> Rules:
    return Rules(
        zone=options.zone,
        history=DayRange(first=options.history_start),
        payout_clients=tuple(options.payout_clients),
    )


def add_sizing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partition-by", choices=DATE_SPANS, default=DEFAULT_SIZING.dates
    )
    parser.add_argument("--buckets", type=int, default=DEFAULT_SIZING.buckets)
    parser.add_argument("--ids-per-range", type=int, default=DEFAULT_SIZING.ids)


def build_sizing(options: Namespace) -> PartitionSizing:
    return PartitionSizing(options.partition_by, options.buckets, options.ids_per_range)


def add_store(parser: ArgumentParser, kind: str | None = None) -> None:
    """Add options for a stored table. If omitted, ``kind`` becomes a positional CLI argument."""
    if kind:
        parser.set_defaults(kind=kind)
    else:
        parser.add_argument("kind", choices=LAYOUTS)
    parser.add_argument(
        "--table", required=True, help="its folder, or its name in --warehouse"
    )
    target_group = parser.add_mutually_exclusive_group()
    target_group.add_argument("--warehouse", metavar="TOML", help="connection file")
    target_group.add_argument("--publish-as", **VIEW)
    add_sizing(parser)


def build_store(spark: SparkSession, options: Namespace) -> PeriodStore:
    layout = LAYOUTS[options.kind]
    if options.warehouse:
        database, _ = _read_connection_config(spark, options.warehouse)
        return DatabaseStore(database, options.table, layout)
    store = ParquetStore(spark, options.table, layout, build_sizing(options))
    if options.publish_as:
        store.publish_as(options.publish_as)
    return store


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder; default: print a preview"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def deliver(df: DataFrame, options: Namespace) -> None:
    """Write or preview a DataFrame according to the ``add_output`` options."""
    if not options.output:
        df.show(truncate=False)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)


def _read_connection_config(
    spark: SparkSession, path: str
) -> tuple[Database, dict[str, str]]:
    """Read database settings and table names from TOML, keeping passwords off the command line."""
    config = tomllib.loads(Path(path).read_text())
    table_names = config.pop("tables", {})
    return Database(spark, **config), table_names
