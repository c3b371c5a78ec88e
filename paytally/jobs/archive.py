"""Import text dumps of historical card payments."""

from pyspark.sql import DataFrame, SparkSession

from paytally.functions.measures import round_measures
from paytally.plans.archive import TYPED_SCHEMA, archived_card_days, parse_archive_rows
from paytally.plans.refresh import get_covering_slices
from paytally.rules import DEFAULT_RULES, Rules
from paytally.session import materialize
from paytally.sources.schemas import SCHEMAS
from paytally.stores.periodic import PeriodStore
from paytally.stores.versioned import VersionedTable


class ImportedArchive:
    """Stores a dump as a typed table, plus a quarantine table of raw rows with parse errors."""

    def __init__(self, spark: SparkSession, path: str):
        quarantine_schema = f"{SCHEMAS['payin_archive']}, bad_columns string"
        self.typed = VersionedTable(spark, f"{path}/typed", TYPED_SCHEMA)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", quarantine_schema)

    def replace(self, raw_df: DataFrame) -> None:
        """Import a dump, overwriting the previous import. Each value is parsed only once."""
        parsed_df = materialize(parse_archive_rows(raw_df))
        self.quarantine.replace(
            parsed_df.where("raw IS NOT NULL").select("raw.*", "bad_columns")
        )
        self.typed.replace(parsed_df)


def load_archived_cards(
    store: PeriodStore, raw_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the card table's payins for exactly the dates present in the dump."""
    card_daily_df = materialize(
        archived_card_days(raw_df, rules).selectExpr(
            round_measures(*store.layout.columns)
        )
    )
    store.replace(card_daily_df, get_covering_slices(card_daily_df, store.layout))
