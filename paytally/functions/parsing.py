"""Strict parsers for string columns. Unparseable values become null.

Spark's built-in casts are too lenient for amounts and ids (they accept ``3E+09`` and round
``1.005``), so each parser first validates the whole string against a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    last_day,
    lit,
    regexp_extract,
    when,
)

_DATE_PATTERN = r"^((?!0000)[0-9]{4}-[0-9]{1,2})-[0-9]+\z"
_INTEGER_PATTERN = r"^(-?[0-9]+)(?:\.0)?\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|([+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)))?\z"
)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format, with or without zero padding."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def repaired_date(text: Column) -> Column:
    """Like ``parse_strict_date``, but map an out-of-range day, including 0, to the month end."""
    month = regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")
    return coalesce(parse_strict_date(text), last_day(month))


def read_bigint(text: Column) -> Column:
    """Parse a bigint, allowing a minus sign and the ``.0`` suffix that spreadsheets append."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer using the same format as ``read_bigint``."""
    return read_bigint(text).try_cast("int")


def read_amount(text: Column) -> Column:
    """Parse a monetary amount with at most two decimal places."""
    return when(text.rlike(_AMOUNT_PATTERN), text).try_cast("decimal(18,2)")


def read_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to UTC. Assume UTC if it has no ``Z`` or offset."""
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = concat(lit("UTC"), regexp_extract(text, _TIMESTAMP_PATTERN, 2))
    return convert_timezone(offset, lit("UTC"), local_ts)
