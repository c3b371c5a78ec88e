"""Extract fields from the JSON column ``extra``.

A field is null if its path is missing or JSON null, or if ``extra`` is not a single valid JSON
object. Keys are case-sensitive, and numbers keep their original text representation.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
)

# Maps issuer column names to their JSON keys under binInfo.
ISSUER_FIELDS = {
    "bank_name": "bankName",
    "payment_system": "paymentSystem",
    "bank_country": "country",
}

# Optional pre-extracted columns, one per field. If all are present, ``extra`` is not read.
EXTRACTED_COLUMNS = {name: f"extra_{name}" for name in [*ISSUER_FIELDS, "pan"]}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Randomly generated so that input JSON cannot spoof the end of its envelope.
_SENTINEL = secrets.token_hex(8)


def _parsed(field_schemas: list[str]) -> Column:
    """Parse the given fields from ``extra``, returning null on invalid JSON or a type mismatch."""
    # from_json ignores anything after the first value. Inside an envelope, trailing text either
    # causes a parse error or prevents the sentinel from being the second and last element.
    envelope = concat(lit('{"body":['), "extra", lit(f',{{"seal":"{_SENTINEL}"}}]}}'))
    envelope_schema = f"body array<struct<{', '.join([*field_schemas, 'seal string'])}>>, error string"

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["body"], 1)["seal"] == _SENTINEL
        return when(parsed["error"].isNull() & has_sentinel, get(parsed["body"], 0))

    return transform(
        array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _with_json_fields(
    orders: DataFrame, field_schemas: list[str], field_exprs: dict[str, str]
) -> DataFrame:
    """Parse ``extra`` once per order as ``_json`` and add the ``field_exprs`` derived from it."""
    parsed = _parsed(field_schemas)
    if len(field_schemas) > 1:
        # Fall back to parsing each field separately so one type mismatch does not null the others.
        parsed_by_field = {
            field_schema.split()[0]: _parsed([field_schema])
            for field_schema in field_schemas
        }
        fallback_cols = [
            struct_col[name].alias(name) for name, struct_col in parsed_by_field.items()
        ]
        parsed = coalesce(
            parsed, struct(*fallback_cols, lit(None).cast("string").alias("seal"))
        )
    # explode blocks pushdown of filters and join keys, which would otherwise re-parse the JSON.
    return orders.withColumn("_json", explode(array(parsed))).selectExpr(
        "* EXCEPT (_json)", *[f"{expr} AS {name}" for name, expr in field_exprs.items()]
    )


def _json_text_sql(parent: str, key: str) -> str:
    """Build SQL for a field's text. The parser reformats floats, so read those from raw JSON."""
    parsed = f"_json.{parent}.{key}"
    raw_number = rf"""regexp_extract(extra, r'"{key}"\s*:\s*(-?[0-9][-+.0-9eE]*)')"""
    is_reformatted = (
        f"{parsed} < ':' AND contains({parsed}, '.') "
        f"AND string(try_cast({raw_number} AS double)) = {parsed}"
    )
    return f"if({is_reformatted}, {raw_number}, {parsed})"


_ISSUER_SCHEMA = (
    f"binInfo struct<{', '.join(f'{key} string' for key in ISSUER_FIELDS.values())}>"
)
_ISSUER_EXPRS = {
    name: _json_text_sql("binInfo", key) for name, key in ISSUER_FIELDS.items()
}
_CARD_SCHEMA = "cardDetails struct<pan string>"
_CARD_EXPRS = {"pan": _json_text_sql("cardDetails", "pan")}


def with_issuer(orders: DataFrame) -> DataFrame:
    """Add the card issuer columns ``bank_name``, ``payment_system`` and ``bank_country``."""
    if has_extracted_columns(orders):
        return orders.selectExpr(
            "*", *[f"{EXTRACTED_COLUMNS[name]} AS {name}" for name in ISSUER_FIELDS]
        )
    return _with_json_fields(orders, [_ISSUER_SCHEMA], _ISSUER_EXPRS)


def with_card(orders: DataFrame) -> DataFrame:
    """Add ``pan``, the payment card number."""
    if has_extracted_columns(orders):
        return orders.withColumn("pan", col(EXTRACTED_COLUMNS["pan"]))
    return _with_json_fields(orders, [_CARD_SCHEMA], _CARD_EXPRS)


def with_extracted(orders: DataFrame) -> DataFrame:
    """Add ``EXTRACTED_COLUMNS``, for orders that are written once and read many times."""
    if has_extracted_columns(orders):
        return orders
    field_exprs = {
        EXTRACTED_COLUMNS[name]: expr
        for name, expr in (_ISSUER_EXPRS | _CARD_EXPRS).items()
    }
    return _with_json_fields(orders, [_ISSUER_SCHEMA, _CARD_SCHEMA], field_exprs)


def has_extracted_columns(orders: DataFrame) -> bool:
    """Return whether all pre-extracted columns are present."""
    return set(EXTRACTED_COLUMNS.values()) <= set(orders.columns)


def with_known_card(orders: DataFrame) -> DataFrame:
    """Add ``pan`` and filter out orders where it is null or empty."""
    return with_card(orders).where("pan <> ''")


def with_bad_extra_flag(orders: DataFrame) -> DataFrame:
    """Add ``bad_extra``, which is true when ``extra`` is non-null but not a valid JSON object."""
    return _with_json_fields(
        orders, [], {"bad_extra": "extra IS NOT NULL AND _json IS NULL"}
    )
