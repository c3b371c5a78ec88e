"""Parsing and aggregation of archived card payment dumps, in which every column is a string."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, struct, trim, when

from paytally.functions.measures import published
from paytally.functions.parsing import (
    parse_strict_date,
    read_amount,
    read_bigint,
    read_int,
    read_timestamp,
    repaired_date,
)
from paytally.plans.cards import aggregate_daily_card_totals
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.schemas import parse_column_names
from paytally.stores.layouts import CARDS

TYPED_SCHEMA = (
    "order_id bigint, amount decimal(18,2), payer_id string, created_at timestamp_ntz, "
    "status_id int, engine_id bigint, finished_at timestamp_ntz, currency string, pan string, "
    "bad_columns string"
)

_COLUMN_PARSERS = {
    "order_id": read_bigint,
    "amount": read_amount,
    "created_at": read_timestamp,
    "status_id": read_int,
    "engine_id": read_bigint,
    "finished_at": read_timestamp,
}


def parse_archive_rows(raw_df: DataFrame) -> DataFrame:
    """Parse every row into ``TYPED_SCHEMA``, setting malformed values to null.

    Rows with malformed values list the affected columns in ``bad_columns`` and keep the original
    record in the ``raw`` struct.
    """
    parsed_struct = struct(
        *[parser(trim(name)).alias(name) for name, parser in _COLUMN_PARSERS.items()]
    )
    bad_columns_sql = ", ".join(
        f"if(trim({name}) <> '' AND typed.{name} IS NULL, '{name}', NULL)"
        for name in sorted(_COLUMN_PARSERS)
    )
    columns = [
        f"typed.{n}" if n in _COLUMN_PARSERS else n
        for n in parse_column_names(TYPED_SCHEMA)
    ]
    # explode() blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        raw_df.withColumn("typed", explode(array(parsed_struct)))
        .selectExpr("*", f"concat_ws(',', {bad_columns_sql}) AS bad_columns")
        .selectExpr(
            *columns,
            f"if(bad_columns = '', NULL, ({', '.join(raw_df.columns)})) AS raw",
        )
    )


def archived_card_days(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate the archive and aggregate it into unrounded payin rows for the card table."""
    totals = aggregate_daily_card_totals(
        parse_archive_rows(raw_df.distinct()), "payin", rules
    )
    return totals.selectExpr(published(*CARDS.columns))


def report_date_repairs(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct string in ``date_col`` with its parsed date, outcome and row count."""
    raw_date = col(date_col)
    outcome = (
        when(parse_strict_date(raw_date).isNotNull(), "valid")
        .when(col("repaired_date").isNotNull(), "repaired")
        .otherwise("unreadable")
    )
    return (
        df.groupBy(date_col)
        .agg(count("*").alias("rows_count"))
        .withColumn("repaired_date", repaired_date(raw_date))
        .select(date_col, "repaired_date", outcome.alias("outcome"), "rows_count")
    )
