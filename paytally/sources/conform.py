"""Conform source data to a table's expected schema in strict or lenient mode."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, trim, when

from paytally.functions.parsing import (
    read_amount,
    read_bigint,
    read_int,
    read_timestamp,
)
from paytally.functions.times import to_utc_ntz
from paytally.sources.schemas import SCHEMAS, parse_column_names

_STRING_PARSERS = {
    "bigint": read_bigint,
    "int": read_int,
    "decimal(18,2)": read_amount,
    "timestamp_ntz": read_timestamp,
}


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``actual_columns`` lacks any column in the schema of ``table``."""
    missing = sorted(
        set(parse_column_names(SCHEMAS[table]))
        - {name.lower() for name in actual_columns}
    )
    if missing:
        raise ValueError(f"source table {table} lacks the columns {', '.join(missing)}")


def conform(
    table: str, df: DataFrame, lenient: bool = False, keep: Iterable[str] = ()
) -> DataFrame:
    """Cast ``df`` to the schema of ``table``, passing through any ``keep`` columns that exist.

    Missing columns and invalid values raise an error, or become null if ``lenient`` is set.
    """
    if not lenient:
        require_columns(table, df.columns)
    actual_types = _get_actual_types(df)
    columns = [
        _cast_column(name, actual_types.get(name), dtype, lenient).alias(name)
        for name, dtype in _get_expected_types(table).items()
    ]
    return df.select(*columns, *[name for name in keep if name in df.columns])


def classify_columns(table: str, df: DataFrame) -> dict[str, str]:
    """Classify each column as ``kept``, ``converted``, ``missing`` or ``dropped`` by ``conform``."""
    expected_types = _get_expected_types(table)
    actual_types = _get_actual_types(df)
    statuses = {
        name: {None: "missing", dtype: "kept"}.get(actual_types.get(name), "converted")
        for name, dtype in expected_types.items()
    }
    return statuses | {
        name: "dropped" for name in df.columns if name.lower() not in expected_types
    }


def bad_values(table: str, df: DataFrame) -> DataFrame:
    """Return the ``column_name`` and raw ``value`` of each value that fails lenient conversion.

    Blank strings are treated as missing rather than invalid.
    """
    expected_types = _get_expected_types(table)
    actual_types = _get_actual_types(df)

    def build_cast_check(name: str) -> Column:
        raw_value = col(name).cast("string")
        cast_is_null = _cast_column(
            name, actual_types[name], expected_types[name], lenient=True
        ).isNull()
        return struct(
            lit(name), when(cast_is_null & (trim(raw_value) != ""), raw_value)
        )

    converted_columns = [
        name
        for name, status in classify_columns(table, df).items()
        if status == "converted"
    ]
    checks = array(*map(build_cast_check, converted_columns)).cast(
        "array<struct<name string, value string>>"
    )
    return df.select(inline(checks).alias("column_name", "value")).where(
        "value IS NOT NULL"
    )


def _cast_column(
    name: str, actual_type: str | None, expected_type: str, lenient: bool
) -> Column:
    if actual_type is None:
        return lit(None).cast(expected_type)
    value = to_utc_ntz(col(name)) if actual_type == "timestamp" else col(name)
    if not lenient or expected_type in (actual_type, "string"):
        return value.cast(expected_type)
    if actual_type == "string":
        return _STRING_PARSERS[expected_type](trim(value))
    # Casting via string accepts any source type and avoids truncating fractional IDs.
    text = value.cast("string")
    return (
        _STRING_PARSERS[expected_type](text)
        if expected_type.endswith("int")
        else text.try_cast(expected_type)
    )


def _get_expected_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def _get_actual_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in df.dtypes}
