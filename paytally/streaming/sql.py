"""DuckDB batch queries that define each stream's expected output after all input is processed."""

from paytally.plans.sql import (
    ENRICHED_INVOICES,
    HISTORY_START,
    IS_H2H,
    cluster,
    current,
    microseconds_between,
    round_measures,
    full_card_table_sql,
    full_summary_sql,
)
from paytally.reports.sql import INVOICES_WITH_CARD

STREAM_SUMMARY_REFRESH = round_measures(full_summary_sql("DM", current))

STREAM_CARD_REFRESH = round_measures(full_card_table_sql(current))

STREAM_CHANGE_INGEST = (
    "SELECT DISTINCT *, changed_at::DATE AS change_date FROM invoice_change"
)

STREAM_INVOICE_ENRICHMENT = ENRICHED_INVOICES

STREAM_PAYER_CLUSTERS = f"""
    SELECT payer_id, count(*) AS orders_count, {cluster("orders_count")} AS cluster,
        min(created_at) AS first_order_at, max(created_at) AS last_order_at
    FROM invoice WHERE payer_id IS NOT NULL AND created_at >= {HISTORY_START} GROUP BY payer_id"""

STREAM_PAYER_SESSIONS = """
    WITH gaps AS (
        SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
        FROM invoice WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
        WINDOW w AS (PARTITION BY payer_id ORDER BY created_at)
    )
    SELECT payer_id, min(created_at) AS session_start, max(created_at) AS session_end,
        count(*) AS orders_count, count(*) FILTER (status_id = 2) AS success_orders_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY payer_id ORDER BY created_at) n FROM gaps)
    GROUP BY payer_id, n"""

STREAM_CARD_BURSTS = f"""
    SELECT pan, date_trunc('minute', created_at) AS window_start, count(*) AS orders_count,
        count(*) FILTER (status_id IS DISTINCT FROM 2) AS reject_count
    FROM ({INVOICES_WITH_CARD}) WHERE created_at IS NOT NULL AND {IS_H2H}
    GROUP BY 1, 2 HAVING orders_count >= 3"""

STREAM_PAYIN_PAYOUT_MATCH = f"""
    SELECT a.id AS attempt_id, pan, count(*) AS payins, max(i.created_at) AS last_payin_at
    FROM withdraw_engine a JOIN withdraw w ON w.id = a.order_id
    JOIN ({INVOICES_WITH_CARD} AND status_id = 2) i ON pan = recipient
        AND i.created_at BETWEEN a.created_at - INTERVAL 1 HOUR AND a.created_at
    GROUP BY 1, 2"""

STREAM_ENGINE_HEALTH = f"""
    SELECT engine_id,
        time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * back) AS window_start,
        count(*) AS orders_count, count(*) FILTER (status_id = 2) / count(*) AS success_rate,
        sum({microseconds_between()})::DOUBLE / 1e6 / count(finished_at) AS avg_close_time
    FROM invoice, range(4) quarters(back) WHERE created_at IS NOT NULL GROUP BY 1, 2"""

STREAM_STUCK_ORDERS = f"""
    SELECT id, client_id, engine_id, status_id, created_at,
        {microseconds_between("created_at", "clock")} / 1e6 AS open_seconds
    FROM {current("invoice")}, (SELECT max(changed_at) AS clock FROM invoice_change)
    WHERE finished_at IS NULL AND created_at < clock - INTERVAL 30 MINUTE"""
