"""Store order counts per card and timestamp to detect duplicate submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from paytally.periods import DayRange
from paytally.plans.cards import count_orders_per_timestamp
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource
from paytally.stores.versioned import VersionedTable


class BurstLog:
    """An append-only table of the order counts from every run."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "pan string, created_at timestamp_ntz, orders_count bigint"
        self.table = VersionedTable(spark, path, schema)

    def append(
        self, source: PaymentSource, days: DayRange, rules: Rules = DEFAULT_RULES
    ) -> None:
        """Append the order counts for the given days."""
        self.table.append(count_orders_per_timestamp(source, days, rules))

    def busiest_first(self) -> DataFrame:
        # Nearly all counts are 1, so the secondary sort keys prevent partition skew.
        return self.table.read().orderBy(desc("orders_count"), "pan", "created_at")
