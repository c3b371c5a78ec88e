"""Independent DuckDB SQL reference queries for the outputs of the jobs in ``queries``."""

from paytally.plans.sql import (
    CARD_DAILY_PAYIN,
    HISTORY_START,
    IS_H2H,
    LOAD_REQUEST_PLAN,
    PAN,
    daily_card_totals_sql,
    card_payins_sql,
    current,
    moscow_period,
    round_measures,
    union,
    full_summary_sql,
)
from paytally.sources.schemas import INVOICE, parse_column_names

_IN_AUGUST = "BETWEEN DATE '2025-08-01' AND DATE '2025-08-31'"

SUMMARY_BACKFILL = round_measures(full_summary_sql())

SUMMARY_RUN = f"SELECT * FROM ({round_measures(full_summary_sql('DM'))}) WHERE date_start {_IN_AUGUST}"

SUMMARY_LOAD_CURRENT = f"""
    SELECT * FROM ({SUMMARY_BACKFILL})
    WHERE granularity || ' ' || date_start IN ('D 2025-08-29', 'D 2025-09-02', 'D 2025-09-03',
        'W 2025-08-18', 'W 2025-08-25', 'M 2025-07-01', 'M 2025-08-01')"""

SUMMARY_LOAD_REQUESTS = f"""
    SELECT s.* FROM ({SUMMARY_BACKFILL}) s
    SEMI JOIN (SELECT * FROM load_request JOIN ({LOAD_REQUEST_PLAN}) USING (request_id)) r
        ON r.order_type = s.order_type AND r.granularity = s.granularity
        AND s.date_start >= range_start AND s.date_start < range_end_exclusive"""

SUMMARY_CSV_EXPORT = f"""
    SELECT * REPLACE (date_start::VARCHAR AS date_start, date_end::VARCHAR AS date_end)
    FROM ({full_summary_sql("D")})"""

DATABASE_CARD_PUBLISH = f"""
    WITH august AS (
        SELECT * FROM ({round_measures(daily_card_totals_sql(card_payins_sql(current("invoice")), "payin"))})
        WHERE date {_IN_AUGUST}
    )
    SELECT * FROM august
    UNION ALL SELECT * FROM ({round_measures(CARD_DAILY_PAYIN)})
    WHERE date NOT {_IN_AUGUST} OR NOT EXISTS (SELECT * FROM august)"""

CARD_BURSTS = f"""
    SELECT {PAN} AS pan, created_at, count(*) AS orders_count
    FROM invoice WHERE created_at >= TIMESTAMP '2025-08-01' AND {IS_H2H}
    GROUP BY 1, 2 ORDER BY 3 DESC"""


def _parse_integer_sql(column: str, sql_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '-?[0-9]+(\.0)?')
        THEN try_cast(split_part(trim({column}, ' '), '.', 1) AS {sql_type}) END"""


def _parse_timestamp_sql(column: str) -> str:
    text = f"trim({column}, ' ')"
    pattern = (
        r"\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    )
    offset = rf"regexp_extract({text}, '[+-]\d\d:\d\d$')"
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text}[:4] > '0000'
            AND {text}[12:13] < '24' AND {offset}[2:] <= '18:00'
        THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(coalesce(try_cast({offset}[:3] AS INT) * 60
                + try_cast({offset}[1] || {offset}[5:] AS INT), 0)) END"""


_CONVERSIONS = {
    "amount": r"""CASE WHEN regexp_full_match(trim(amount, ' '), '-?\d{1,16}(\.\d\d?)?')
        THEN try_cast(amount AS DECIMAL(18,2)) END""",
    "created_at": _parse_timestamp_sql("created_at"),
    "engine_id": _parse_integer_sql("engine_id", "BIGINT"),
    "finished_at": _parse_timestamp_sql("finished_at"),
    "order_id": _parse_integer_sql("order_id", "BIGINT"),
    "status_id": _parse_integer_sql("status_id", "INT"),
}


def _typed_archive_sql(source: str) -> str:
    converted = ", ".join(f"{expr} AS {name}" for name, expr in _CONVERSIONS.items())
    invalid_columns = ", ".join(
        f"CASE WHEN trim({name}, ' ') <> '' AND ({expr}) IS NULL THEN '{name}' END"
        for name, expr in _CONVERSIONS.items()
    )
    return f"""
        SELECT * EXCLUDE (processing_date) REPLACE ({converted})
        FROM (SELECT *, concat_ws(',', {invalid_columns}) AS bad_columns FROM {source})"""


ARCHIVE_IMPORT = _typed_archive_sql("payin_archive")

ARCHIVE_CARD_LOAD = round_measures(
    daily_card_totals_sql(
        _typed_archive_sql("(SELECT DISTINCT * FROM payin_archive)"), "payin"
    )
)

_RULE_RESULTS = """
    UNPIVOT (
        SELECT order_type, id, created_at IS NULL AS no_created_at, amount IS NULL AS no_amount,
            status_id IS NULL AS no_status, amount < 0 AS negative_amount,
            finished_at < created_at AS finished_before_created,
            (client_id IN (SELECT id FROM client_list)) IS NOT TRUE AS unknown_client,
            (currency_id IN (SELECT id FROM currency_list)) IS NOT TRUE AS unknown_currency,
            (engine_id IN (SELECT id FROM engine_list)) IS NOT TRUE AS unknown_engine,
            order_type = 'invoice'
                AND (order_type_id IN (SELECT id FROM order_type_list)) IS NOT TRUE
                AS unknown_order_type,
            order_type = 'payout' AND (order_id IN (SELECT id FROM withdraw)) IS NOT TRUE
                AS unknown_order,
            CASE WHEN json_valid(extra) THEN json_type(extra) <> 'OBJECT'
                ELSE extra IS NOT NULL END AS bad_extra
        FROM (
            SELECT 'invoice' AS order_type, * FROM invoice
            UNION ALL BY NAME SELECT 'payout' AS order_type, * FROM withdraw_engine
        )
    ) ON COLUMNS(* EXCLUDE (order_type, id)) INTO NAME rule VALUE broken"""

ORDER_VALIDATION = f"SELECT order_type, id, rule FROM ({_RULE_RESULTS}) WHERE broken"

MERGE_PARTIAL_COUNTS = f"""
    SELECT payer_id, count(*) AS orders_count, count(DISTINCT {moscow_period("month")}) AS batches
    FROM invoice WHERE payer_id IS NOT NULL AND created_at >= {HISTORY_START} GROUP BY payer_id"""

INVOICE_MERGE_CHANGES = f"SELECT * FROM {current('invoice')}"

PAYOUT_MERGE_CHANGES = f"SELECT * FROM {current('withdraw_engine')}"


def _column_report_sql(
    source: str, column: str, state: str, expr: str = "NULL", raw: str = "NULL"
) -> str:
    is_invalid = f"trim({raw}, ' ') <> '' AND ({expr}) IS NULL"
    return f"""
        SELECT '{source}' AS source, '{column}' AS column_name, '{state}' AS state,
            count(*) AS rows_count,
            if(state = 'dropped', NULL, count(*) FILTER (({expr}) IS NULL)) AS null_count,
            count(*) FILTER ({is_invalid}) AS bad_count,
            (SELECT {raw}::VARCHAR FROM {source} WHERE {is_invalid}
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_bad_value
        FROM {source}"""


SOURCE_CONFORM = union(
    *[
        _column_report_sql("invoice", name, "kept", name)
        for name in parse_column_names(INVOICE)
    ],
    _column_report_sql("payin_archive", "payer_id", "kept", "payer_id"),
    *[
        _column_report_sql(
            "payin_archive", raw.removeprefix("order_"), "converted", expr, raw
        )
        for raw, expr in _CONVERSIONS.items()
    ],
    *[
        _column_report_sql("payin_archive", name, "missing")
        for name in ("payer_ip", "client_id", "currency_id", "order_type_id", "extra")
    ],
    *[
        _column_report_sql("payin_archive", name, "dropped")
        for name in ("currency", "pan", "processing_date")
    ],
)
