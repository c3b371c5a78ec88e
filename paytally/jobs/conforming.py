"""Conform arbitrary input to a declared schema, store it and report data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, min_by, struct

from paytally.sources.conform import bad_values, classify_columns, conform
from paytally.sources.schemas import SCHEMAS
from paytally.stores.versioned import VersionedTable

_BAD_VALUES_SCHEMA = (
    "source string, column_name string, value string, occurrences bigint"
)


def store_conformed(
    df: DataFrame, source_name: str, path: str, table_name: str = "invoice"
) -> DataFrame:
    """Write all rows to ``<path>/rows`` and each distinct bad value to ``<path>/bad_values``.

    Returns:
        One row per declared or input column, with its ``state``, null count, bad value count and
        most frequent bad value. Ties are broken by taking the smallest value.
    """
    conformed_table = VersionedTable(
        df.sparkSession, f"{path}/rows", SCHEMAS[table_name]
    )
    bad_values_table = VersionedTable(
        df.sparkSession, f"{path}/bad_values", _BAD_VALUES_SCHEMA
    )
    bad_values_table.replace(
        bad_values(table_name, df)
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"), lit(source_name).alias("source"))
    )
    conformed_table.replace(conform(table_name, df, lenient=True))

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(state).alias("state"),
            count("*").alias("rows_count"),
            expr(
                "bigint(NULL)" if state == "dropped" else f"count_if({name} IS NULL)"
            ).alias("null_count"),
        )
        for name, state in classify_columns(table_name, df).items()
    ]
    top_bad_value = min_by("value", struct(-col("occurrences"), "value"))
    bad_value_stats_df = (
        bad_values_table.read()
        .groupBy("column_name")
        .agg(
            F.sum("occurrences").alias("bad_count"),
            top_bad_value.alias("top_bad_value"),
        )
    )
    return (
        conformed_table.read()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .join(bad_value_stats_df, "column_name", "left")
        .fillna({"bad_count": 0})
        .select(lit(source_name).alias("source"), "*")
    )
