"""Access to the payment source tables used by plans and jobs."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paytally.functions.extra import (
    EXTRACTED_COLUMNS,
    has_extracted_columns,
    with_extracted,
)
from paytally.functions.times import any_of, between_days, within_days
from paytally.operators.changelog import apply_changelog
from paytally.operators.joins import broadcast_if_small
from paytally.periods import DayRange, merge_ranges
from paytally.sources.conform import conform, require_columns
from paytally.sources.database import Database
from paytally.sources.files import Folder
from paytally.sources.schemas import ORDER_TABLES, SCHEMAS

# Optional partition column of the fact tables: the UTC date of created_at.
CREATED_DATE = "created_date"
# Marker file indicating that JSON fields are extracted for all orders in a source directory.
EXTRACTED_MARKER = "_EXTRACTED"

# The name column of each lookup table.
LOOKUP_NAMES = {
    "client_list": "name",
    "currency_list": "system_name",
    "engine_list": "display_name",
    "order_type_list": "system_name",
}

# JDBC partition column for parallel reads of each table that grows over time.
_SPLIT_COLUMNS = {
    "invoice": "id",
    "withdraw": "id",
    "withdraw_engine": "id",
    "invoice_change": "change_id",
    "withdraw_engine_change": "change_id",
}

# Optional columns that a source may have in addition to its declared schema.
_DERIVED_COLUMNS = (*EXTRACTED_COLUMNS.values(), CREATED_DATE)

# Reads a fact table for date ranges in a time zone. May also return orders outside the ranges.
type DayOpener = Callable[[str, list[DayRange], str], DataFrame]


def with_created_date(orders: DataFrame) -> DataFrame:
    """Add the ``created_date`` partition column."""
    return orders.withColumn(CREATED_DATE, col("created_at").cast("date"))


def filter_by_created_date(
    orders: DataFrame, ranges: Iterable[DayRange], zone: str
) -> DataFrame:
    """Return orders created in the date ranges in ``zone``, pruning partitions where possible."""
    ranges = merge_ranges(ranges)
    if CREATED_DATE in orders.columns:
        # Pad the ranges because a local day can overlap the previous or next UTC day.
        orders = orders.where(
            any_of(between_days(CREATED_DATE, r.padded(1)) for r in ranges)
        )
    return orders.where(within_days("created_at", ranges, zone))


class PaymentSource:
    """Provides the tables in ``SCHEMAS`` by name, loading each one lazily.

    With ``lenient``, every source type reads missing columns and invalid values as null instead of
    failing; see ``sources.conform``.

    Attributes:
        snapshot: The source before its changelogs were applied, or ``self`` if none were.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        read_days: DayOpener | None = None,
        snapshot: "PaymentSource | None" = None,
    ):
        self.spark = spark
        self.table = cache(read_table)
        self.snapshot = snapshot or self
        self._open_days = read_days or (lambda name, *_: self.table(name))
        self._joinable = cache(lambda name: broadcast_if_small(self.table(name)))

    @classmethod
    def of(cls, spark: SparkSession, source: "Tables") -> "PaymentSource":
        """Return an existing ``PaymentSource`` as is, or create one from a Parquet directory."""
        return (
            source
            if isinstance(source, PaymentSource)
            else cls.from_parquet(spark, source)
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        base_path: str,
        verify: bool = False,
        lenient: bool = False,
    ) -> Self:
        """Read ``<base_path>/<table>.parquet`` files or directories with the declared schemas.

        Spark reads missing columns as null. ``verify`` raises an error instead, at the cost of one
        extra footer read per table. Jobs that publish results should enable it.
        """
        is_extracted = Folder(spark, base_path).has(EXTRACTED_MARKER)

        def read_table(name: str) -> DataFrame:
            path = f"{base_path}/{name}.parquet"
            schema = SCHEMAS[name]
            if lenient:
                return conform(
                    name, spark.read.parquet(path), lenient, keep=_DERIVED_COLUMNS
                )
            if verify:
                require_columns(name, spark.read.parquet(path).columns)
            if is_extracted and name in ORDER_TABLES:
                schema += "".join(
                    f", {column} string" for column in EXTRACTED_COLUMNS.values()
                )
            return spark.read.schema(schema).parquet(path)

        return cls(spark, read_table)

    @classmethod
    def from_database(
        cls,
        database: Database,
        overrides: Mapping[str, str] | None = None,
        lenient: bool = False,
    ) -> Self:
        """Read from a database. ``overrides`` maps logical table names to physical ones."""
        physical_names = {name: name for name in SCHEMAS} | dict(overrides or {})

        def read_table(name: str) -> DataFrame:
            df = database.read_table(physical_names[name], _SPLIT_COLUMNS.get(name))
            return conform(name, df, lenient, keep=_DERIVED_COLUMNS)

        def read_days(name: str, ranges: list[DayRange], zone: str) -> DataFrame:
            df = database.read_days(physical_names[name], "created_at", ranges, zone)
            return conform(name, df, lenient, keep=_DERIVED_COLUMNS)

        return cls(database.spark, read_table, read_days)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, lenient: bool = False
    ) -> Self:
        """Read ``<namespace>.<table>`` from the session catalog, regardless of table format."""

        def read_table(name: str) -> DataFrame:
            return conform(
                name, spark.table(f"{namespace}.{name}"), lenient, keep=_DERIVED_COLUMNS
            )

        return cls(spark, read_table)

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoice")

    @property
    def payout_attempts(self) -> DataFrame:
        return self.table("withdraw_engine")

    @property
    def payout_orders(self) -> DataFrame:
        return self.table("withdraw")

    def created(self, table: str, ranges: Iterable[DayRange], zone: str) -> DataFrame:
        """Read orders created in the date ranges in ``zone``, using range reads if supported."""
        ranges = merge_ranges(ranges)
        return filter_by_created_date(
            self._open_days(table, ranges, zone), ranges, zone
        )

    def lookup(self, table: str, key: str, name: str) -> DataFrame:
        """Return a lookup table for joining, with its columns aliased to ``key`` and ``name``."""
        return self._joinable(table).selectExpr(
            f"id AS {key}", f"{LOOKUP_NAMES[table]} AS {name}"
        )

    def replacing(self, **tables: DataFrame) -> "PaymentSource":
        """Return a new source with the named tables overridden by the given DataFrames."""
        return PaymentSource(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
            lambda name, *args: (
                tables[name] if name in tables else self._open_days(name, *args)
            ),
        )

    def current(self) -> "PaymentSource":
        """Return a new source with the changelogs applied to both fact tables."""

        def apply_changes(name: str, snapshot: DataFrame) -> DataFrame:
            if name not in ORDER_TABLES:
                return snapshot
            changes = with_created_date(self.table(f"{name}_change"))
            if has_extracted_columns(snapshot):
                changes = with_extracted(changes)
            return apply_changelog(snapshot, changes)

        return PaymentSource(
            self.spark,
            lambda name: apply_changes(name, self.table(name)),
            lambda name, *args: apply_changes(name, self._open_days(name, *args)),
            snapshot=self,
        )


# A path to a directory of Parquet tables, or any PaymentSource.
type Tables = str | PaymentSource
