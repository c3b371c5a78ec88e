"""Append-only streaming ingestion jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.times import any_of
from paytally.operators.frames import empty_frame
from paytally.plans.extracts import invoice_extract
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.files import Folder
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import SCHEMAS
from paytally.streaming.runner import build_foreach_batch_writer


class EnrichedInvoices:
    """Appends incoming invoices to the invoice extract. ``source`` provides the lookup tables."""

    def __init__(self, source: PaymentSource, path: str, rules: Rules = DEFAULT_RULES):
        self._source = source
        self._path = path
        self._rules = rules

    def follow(self, invoices: DataFrame) -> DataStreamWriter:
        return (
            self._enriched(invoices)
            .writeStream.format("parquet")
            .options(
                path=f"{self._path}/table",
                checkpointLocation=f"{self._path}/checkpoint",
            )
        )

    def read(self) -> DataFrame:
        spark = self._source.spark
        empty_df = self._enriched(empty_frame(spark, SCHEMAS["invoice"]))
        if not Folder(spark, self._path).has("table"):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(f"{self._path}/table")

    def publish_as(self, name: str) -> None:
        catalog = self._source.spark.catalog
        if not catalog.tableExists(name):
            catalog.createTable(
                name, f"{self._path}/table", "parquet", self.read().schema
            )

    def _enriched(self, invoices: DataFrame) -> DataFrame:
        return invoice_extract(
            self._source.replacing(invoice=invoices), rules=self._rules
        )


class ChangeLogIngestion:
    """Ingests each change exactly once into a table partitioned by ``change_date``.

    Duplicates of a change share a date, so a batch is deduplicated against only its own date
    partitions, no matter how long ago the original arrived. This also makes replays idempotent.
    Each batch adds one ``delivery=...`` subpartition to each of its date partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, changelog_table: str = "invoice_change"
    ):
        self._spark = spark
        self._path = path
        self._table = f"{path}/table"
        self._schema = f"{SCHEMAS[changelog_table]}, change_date date"
        self._names: list[str] = []

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        dated_changes = changes.withColumn(
            "change_date", col("changed_at").cast("date")
        )
        return build_foreach_batch_writer(dated_changes, self._land, self._path)

    def read(self) -> DataFrame:
        return self._read(Folder(self._spark, self._table).names())

    def publish_as(self, name: str) -> None:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._schema}, delivery string) "
            "USING parquet PARTITIONED BY (change_date, delivery) LOCATION :folder",
            {"name": name, "folder": self._table},
        )
        self._names.append(name)
        self._announce()

    def _announce(self) -> None:
        if Folder(self._spark, self._path).has("table"):
            for name in self._names:
                self._spark.catalog.recoverPartitions(name)

    def _read(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            return empty_frame(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._table)
        return reader.parquet(*[f"{self._table}/{name}" for name in partitions]).drop(
            "delivery"
        )

    def _land(self, batch_df: DataFrame, _: int) -> None:
        id_ranges = (
            batch_df.groupBy("change_date")
            .agg(F.min("change_id"), F.max("change_id"))
            .collect()
        )
        partitions = [f"change_date={day}" for day, _, _ in id_ranges]
        # Filtering on the ID ranges lets the scan skip most files written by earlier batches.
        id_filter = any_of(
            f"change_id BETWEEN {low} AND {high}" for _, low, high in id_ranges
        )
        table_dir = Folder(self._spark, self._table)
        existing = self._read(
            [name for name in partitions if table_dir.has(name)]
        ).where(id_filter)
        new_changes = batch_df.dropDuplicates(["change_id"]).join(
            existing, "change_id", "left_anti"
        )

        # Stage first: a direct append could also commit files left by an interrupted write.
        delivery_id = uuid.uuid4().hex
        staging_path = f"{self._path}/staging/{delivery_id}"
        rebalanced = new_changes.hint("rebalance", "change_date").withColumn(
            "delivery", lit(delivery_id)
        )
        rebalanced.write.partitionBy("change_date", "delivery").parquet(staging_path)
        for name in set(partitions) & set(Folder(self._spark, staging_path).names()):
            staged_dir = Folder(self._spark, f"{staging_path}/{name}")
            Folder(self._spark, f"{self._table}/{name}").adopt(
                staged_dir, f"delivery={delivery_id}"
            )
        self._announce()
