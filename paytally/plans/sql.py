"""Independent DuckDB SQL reference implementations of the core plans.

The queries read views named after the source tables, and the tests compare each plan against its
reference query. The helper functions build SQL fragments shared by this package and others.
"""

HISTORY_START = "TIMESTAMP '2025-03-31 21:00:00'"
IS_H2H = (
    "order_type_id IN (SELECT id FROM order_type_list WHERE system_name ILIKE '%H2H%')"
)
IS_REPORTED_CLIENT = "client_id IN (3960, 3949)"

SUMMARY_KEYS = """granularity, order_type, date_start, date_end, currency, payment_system,
    bank_name, bank_country, cluster, engine, client_name"""
CARD_KEYS = "order_type, date, pan, currency"
DOUBLES = ("amount_sum", "success_amount_sum", "reject_amount_sum", "avg_close_time")
SUMMARY_MEASURES = ("orders_count", "success_orders_count", "user_count", *DOUBLES)
CARD_MEASURES = ("orders_count", "success_orders_count", *DOUBLES)

_UNITS = {"D": "day", "W": "week", "M": "month"}


def to_moscow_time(moment: str) -> str:
    return f"timezone('Europe/Moscow', timezone('UTC', {moment}))"


def moscow_period(unit: str, moment: str = "created_at") -> str:
    return f"date_trunc('{unit}', {to_moscow_time(moment)})::DATE"


def extract_extra_field(path: str) -> str:
    return (
        f"CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.{path}') END"
    )


def microseconds_between(start: str = "created_at", end: str = "finished_at") -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def cluster(count: str) -> str:
    return f"""CASE WHEN {count} > 10 THEN '10+' WHEN {count} > 5 THEN '6 - 10'
        WHEN {count} > 2 THEN '3 - 5' WHEN {count} > 0 THEN ({count})::VARCHAR ELSE '-' END"""


def union(*queries: str) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def round_measures(query: str) -> str:
    columns = ", ".join(
        f"round_even({name} * 100, 0) / 100 AS {name}" for name in DOUBLES
    )
    return f"SELECT * REPLACE ({columns}) FROM ({query})"


def current(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM {table}_change)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, op, changed_at) FROM (
            SELECT * FROM {table}_change
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
        ) WHERE op <> 'D'
    )"""


def lookback_start(watermark: str = "mark", granularity: str = "granularity") -> str:
    return f"""(CASE {granularity} WHEN 'D' THEN {watermark} - INTERVAL 1 MONTH
        WHEN 'W' THEN date_trunc('week', {watermark} - 30) ELSE date_trunc('month', {watermark}) END)::DATE"""


def any_measure_differs(measures: tuple[str, ...]) -> str:
    return " OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in measures)


def repaired(date_str: str) -> str:
    month_start = f"make_date(split_part({date_str}, '-', 1)::INT, split_part({date_str}, '-', 2)::INT, 1)"
    day = f"split_part({date_str}, '-', 3)"
    return f"""CASE WHEN regexp_full_match({date_str}, '[0-9]{{4}}-(0?[1-9]|1[0-2])-[0-9]+')
            AND {date_str} NOT LIKE '0000%'
        THEN CASE WHEN length({day}) <= 2
                AND try_cast({day} AS INT) BETWEEN 1 AND day(last_day({month_start}))
            THEN {month_start} + ({day}::INT - 1) ELSE last_day({month_start}) END END"""


PAN = extract_extra_field("cardDetails.pan")


def _enriched_orders_sql(orders: str, condition: str) -> str:
    return f"""
        SELECT o.*, c.name AS client_name, m.system_name AS currency, e.display_name AS engine,
            {extract_extra_field("binInfo.bankName")} AS bank_name,
            {extract_extra_field("binInfo.paymentSystem")} AS payment_system,
            {extract_extra_field("binInfo.country")} AS bank_country
        FROM {orders} o
        LEFT JOIN client_list c ON c.id = o.client_id
        LEFT JOIN currency_list m ON m.id = o.currency_id
        LEFT JOIN engine_list e ON e.id = o.engine_id
        WHERE created_at IS NOT NULL AND {condition}"""


def _measures_sql(success_status: int) -> str:
    return f"""
        coalesce(sum(amount), 0)::DOUBLE AS amount_sum,
        coalesce(sum(amount) FILTER (status_id = {success_status}), 0)::DOUBLE AS success_amount_sum,
        coalesce(sum(amount) FILTER (status_id IS DISTINCT FROM {success_status}), 0)::DOUBLE
            AS reject_amount_sum,
        sum({microseconds_between()})::DOUBLE / 1e6 / count(finished_at) AS avg_close_time"""


def _summary_sql(
    orders: str, order_type: str, granularity: str, success_status: int
) -> str:
    unit = _UNITS[granularity]
    return f"""
        SELECT '{granularity}' AS granularity, '{order_type}' AS order_type,
            {moscow_period(unit)} AS date_start,
            ({moscow_period(unit)} + INTERVAL 1 {unit})::DATE - 1 AS date_end,
            coalesce(currency, '-') AS currency, coalesce(payment_system, '-') AS payment_system,
            coalesce(bank_name, '-') AS bank_name, coalesce(bank_country, '-') AS bank_country,
            cluster, coalesce(engine, '-') AS engine, coalesce(client_name, '-') AS client_name,
            count(order_id) AS orders_count,
            count(*) FILTER (status_id = {success_status}) AS success_orders_count,
            count(DISTINCT payer_id) AS user_count, {_measures_sql(success_status)}
        FROM ({orders}) GROUP BY 3, 4, 5, 6, 7, 8, 9, 10, 11"""


def clustered_invoices_sql(invoices: str = "invoice") -> str:
    return f"""
        SELECT *, id AS order_id, {cluster("history")} AS cluster
        FROM ({_enriched_orders_sql(invoices, IS_H2H)})
        LEFT JOIN (
            SELECT payer_id, count(*) AS history FROM {invoices}
            WHERE created_at >= {HISTORY_START} GROUP BY payer_id
        ) USING (payer_id)"""


def invoice_summary_sql(granularity: str, invoices: str = "invoice") -> str:
    return _summary_sql(clustered_invoices_sql(invoices), "invoice", granularity, 2)


def payout_summary_sql(granularity: str, attempts: str = "withdraw_engine") -> str:
    enriched = _enriched_orders_sql(attempts, IS_REPORTED_CLIENT)
    orders = f"SELECT *, '-' AS cluster, NULL AS payer_id FROM ({enriched})"
    return _summary_sql(orders, "payout", granularity, 4)


def full_summary_sql(granularities: str = "DWM", table=str) -> str:
    """Build the summary query for both order types.

    Pass ``table=current`` to apply the change logs first.
    """
    return union(
        *[invoice_summary_sql(grain, table("invoice")) for grain in granularities],
        *[
            payout_summary_sql(grain, table("withdraw_engine"))
            for grain in granularities
        ],
    )


def card_payins_sql(invoices: str = "invoice") -> str:
    return f"""
        SELECT o.id AS order_id, amount, payer_id, created_at, status_id, engine_id, finished_at,
            m.system_name AS currency, {PAN} AS pan, created_at::DATE AS processing_date
        FROM {invoices} o JOIN currency_list m ON m.id = o.currency_id
        WHERE created_at IS NOT NULL AND {IS_H2H}"""


def card_payouts_sql(attempts: str = "withdraw_engine") -> str:
    return f"""
        SELECT o.id, order_id, amount, created_at, client_id, status_id, finished_at,
            m.system_name AS currency, w.recipient AS pan, created_at::DATE AS processing_date
        FROM {attempts} o JOIN currency_list m ON m.id = o.currency_id
        LEFT JOIN withdraw w ON w.id = o.order_id
        WHERE created_at IS NOT NULL AND {IS_REPORTED_CLIENT}"""


def daily_card_totals_sql(orders: str, order_type: str) -> str:
    success_status = 2 if order_type == "payin" else 4
    return f"""
        SELECT '{order_type}' AS order_type, created_at::DATE AS date, pan, currency,
            count(order_id) AS orders_count,
            count(*) FILTER (status_id = {success_status}) AS success_orders_count, {_measures_sql(success_status)}
        FROM ({orders})
        WHERE created_at IS NOT NULL AND pan IS NOT NULL AND currency IS NOT NULL
        GROUP BY 2, 3, 4"""


def full_card_table_sql(table=str) -> str:
    """Build the card table query for both order types.

    Pass ``table=current`` to apply the change logs first.
    """
    return union(
        daily_card_totals_sql(card_payins_sql(table("invoice")), "payin"),
        daily_card_totals_sql(card_payouts_sql(table("withdraw_engine")), "payout"),
    )


INVOICE_SUMMARY_DAY = invoice_summary_sql("D")
INVOICE_SUMMARY_WEEK = invoice_summary_sql("W")
INVOICE_SUMMARY_MONTH = invoice_summary_sql("M")
PAYOUT_SUMMARY_DAY = payout_summary_sql("D")
PAYOUT_SUMMARY_WEEK = payout_summary_sql("W")
PAYOUT_SUMMARY_MONTH = payout_summary_sql("M")
CARD_PAYINS = card_payins_sql()
CARD_PAYOUTS = card_payouts_sql()
CARD_DAILY_PAYIN = daily_card_totals_sql(CARD_PAYINS, "payin")
CARD_DAILY_PAYOUT = daily_card_totals_sql(CARD_PAYOUTS, "payout")

_EXTRACT_COLUMNS = f"""{to_moscow_time("created_at")} AS created_at, client_id, status_id, engine_id,
    {to_moscow_time("finished_at")} AS finished_at, client_name, currency, engine, bank_name,
    payment_system, bank_country, {moscow_period("day")} AS processing_date"""

ENRICHED_INVOICES = f"""
    SELECT id AS order_id, amount, payer_id, payer_ip, {_EXTRACT_COLUMNS}
    FROM ({_enriched_orders_sql("invoice", IS_H2H)})"""

ENRICHED_PAYOUTS = f"""
    SELECT id, order_id, amount, {_EXTRACT_COLUMNS}
    FROM ({_enriched_orders_sql("withdraw_engine", IS_REPORTED_CLIENT)})"""

CARD_ORDERS_UNION = f"""
    SELECT order_type, id, order_id, amount, payer_id, created_at, client_id, status_id, engine_id,
        finished_at, currency, pan, processing_date
    FROM (
        SELECT 'payin' AS order_type, * FROM ({CARD_PAYINS})
        UNION ALL BY NAME SELECT 'payout' AS order_type, * FROM ({CARD_PAYOUTS})
    )"""

PAYER_CLUSTERS = f"""
    SELECT payer_id, count(*) FILTER (created_at >= {HISTORY_START}) AS orders_count,
        {cluster("orders_count")} AS cluster
    FROM invoice
    WHERE payer_id IN (SELECT payer_id FROM invoice WHERE created_at IS NOT NULL AND {IS_H2H})
    GROUP BY payer_id"""

PAYER_CLUSTER_DRIFT = f"""
    WITH counts AS (
        SELECT payer_id, count(*) FILTER (side = 'old') AS old_count,
            count(*) FILTER (side = 'new') AS new_count
        FROM (
            SELECT 'old' AS side, * FROM invoice
            UNION ALL SELECT 'new', * FROM {current("invoice")}
        )
        WHERE payer_id IS NOT NULL AND created_at >= {HISTORY_START} GROUP BY payer_id
    ), days AS (
        SELECT payer_id, count(DISTINCT {moscow_period("day")}) AS stale_days,
            min({moscow_period("day")}) AS first_stale_day
        FROM invoice WHERE {IS_H2H} GROUP BY payer_id
    )
    SELECT payer_id, old_count, new_count, {cluster("old_count")} AS old_cluster,
        {cluster("new_count")} AS new_cluster, coalesce(stale_days, 0) AS stale_days,
        first_stale_day
    FROM counts LEFT JOIN days USING (payer_id) WHERE old_cluster <> new_cluster"""

PARAMETERIZED_QUERY = f"""
    SELECT client_id, currency_id, status_id, count(*) AS attempts,
        coalesce(sum(amount), 0)::DOUBLE AS amount_sum
    FROM withdraw_engine WHERE created_at >= {HISTORY_START} AND {IS_REPORTED_CLIENT}
    GROUP BY 1, 2, 3"""

REPAIR_DATES = f"""
    SELECT processing_date, repaired_date,
        CASE WHEN repaired_date IS NULL THEN 'unreadable'
            WHEN split_part(processing_date, '-', 3)
                IN (strftime(repaired_date, '%d'), strftime(repaired_date, '%-d')) THEN 'valid'
            ELSE 'repaired' END AS outcome,
        count(*) AS rows_count
    FROM (SELECT *, {repaired("processing_date")} AS repaired_date FROM payin_archive)
    GROUP BY 1, 2"""

_DATED_REQUESTS = f"""
    SELECT *, {repaired("date_start")} AS first_day, {repaired("date_end")} AS final_day
    FROM load_request"""

LOAD_REQUEST_PLAN = f"""
    WITH judged AS (
        SELECT *, CASE WHEN coalesce(granularity, '') NOT IN ('D', 'W', 'M') THEN 'bad_granularity'
            WHEN coalesce(order_type, '') NOT IN ('invoice', 'payout') THEN 'bad_order_type'
            WHEN first_day IS NULL OR final_day IS NULL THEN 'bad_date'
            WHEN first_day > final_day THEN 'empty' ELSE 'ok' END AS verdict
        FROM ({_DATED_REQUESTS})
    ), widened AS (
        SELECT request_id,
            CASE granularity WHEN 'D' THEN 'day' WHEN 'W' THEN 'week' ELSE 'month' END AS unit,
            date_trunc(unit, first_day)::DATE AS range_start,
            (date_trunc(unit, final_day) + ('1 ' || unit)::INTERVAL)::DATE AS range_end_exclusive
        FROM judged WHERE verdict = 'ok'
    )
    SELECT request_id, verdict, range_start, range_end_exclusive,
        date_sub(unit, range_start, range_end_exclusive) AS periods
    FROM judged LEFT JOIN widened USING (request_id)"""

DATE_RANGE_SCAN = f"""
    SELECT request_id, processing_date, count(*) AS rows_count
    FROM ({_DATED_REQUESTS}) JOIN (
        SELECT 'invoice' AS order_type, processing_date FROM ({ENRICHED_INVOICES})
        UNION ALL SELECT 'payout', processing_date FROM ({ENRICHED_PAYOUTS})
    ) USING (order_type)
    WHERE processing_date BETWEEN first_day AND final_day GROUP BY 1, 2"""

LOOKBACK_WINDOWS = f"""
    WITH stored AS (
        SELECT 'payment_summary' AS table_name, order_type, granularity, date_start, date_end
        FROM ({full_summary_sql()})
        UNION ALL SELECT 'card_daily', order_type, 'D', date, date FROM ({full_card_table_sql()})
    ), marked AS (
        SELECT *, max(date_end) OVER (PARTITION BY table_name, order_type, granularity) AS mark
        FROM stored
    )
    SELECT table_name, order_type, granularity, mark, {lookback_start()} AS lookback_start,
        count(*) FILTER (date_start >= {lookback_start()}) AS stored_rows
    FROM marked GROUP BY 1, 2, 3, 4"""

_SHOWN_MEASURES = ", ".join(
    f"CASE WHEN new.orders_count IS NULL THEN old.{name} ELSE new.{name} END AS {name}"
    for name in SUMMARY_MEASURES
)

SUMMARY_CHANGE_SET = f"""
    SELECT {SUMMARY_KEYS}, {_SHOWN_MEASURES},
        CASE WHEN old.orders_count IS NULL THEN 'insert'
            WHEN new.orders_count IS NULL THEN 'delete' ELSE 'update' END AS change
    FROM ({round_measures(full_summary_sql("D"))}) old
    FULL JOIN ({round_measures(full_summary_sql("D", current))}) new USING ({SUMMARY_KEYS})
    WHERE {any_measure_differs(SUMMARY_MEASURES)}"""

CARD_CHANGE_SET = f"""
    SELECT new.* FROM (
        SELECT *, max(date) OVER (PARTITION BY order_type) AS mark
        FROM ({round_measures(full_card_table_sql())}) WHERE date <= DATE '2025-08-31'
    ) old JOIN ({round_measures(full_card_table_sql(current))}) new USING ({CARD_KEYS})
    WHERE date >= mark - INTERVAL 1 MONTH AND ({any_measure_differs(CARD_MEASURES[1:])})"""
