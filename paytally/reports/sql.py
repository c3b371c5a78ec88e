"""Independent, brute-force DuckDB SQL reference implementations of the exact reports."""

from paytally.plans.sql import (
    CARD_ORDERS_UNION,
    ENRICHED_INVOICES,
    HISTORY_START,
    INVOICE_SUMMARY_MONTH,
    IS_H2H,
    PAN,
    cluster,
    clustered_invoices_sql,
    microseconds_between,
    to_moscow_time,
    moscow_period,
    full_summary_sql,
)

_DAY, _WEEK, _MONTH = map(moscow_period, ("day", "week", "month"))

_ALL_ORDERS = """
    SELECT 'invoice' AS order_type, engine_id, created_at, finished_at FROM invoice
    UNION ALL SELECT 'payout', engine_id, created_at, finished_at FROM withdraw_engine"""

INVOICES_WITH_CARD = (
    f"SELECT * FROM (SELECT *, {PAN} AS pan FROM invoice) WHERE pan <> ''"
)

CLOSED_DAY_LOSS = f"""
    SELECT order_type, processing_date AS date, count(*) AS whole_day_count,
        count(*) FILTER (created_at::TIME <= TIME '23:59:59') AS closed_count,
        count(*) FILTER (created_at::TIME > TIME '23:59:59') AS lost_count
    FROM ({CARD_ORDERS_UNION}) GROUP BY 1, 2"""

COUNT_UNMATCHED = f"""
    SELECT {_DAY} AS date, count(*) AS orders_count,
        count(*) FILTER (payer_id IS NULL) AS no_payer_count,
        count(payer_id) FILTER (cluster = '-') AS no_history_count,
        count(*) FILTER (cluster = '-') AS unmatched_count
    FROM ({clustered_invoices_sql()}) GROUP BY 1"""

DIMENSION_VALUES = f"""
    SELECT order_type, dimension, value, min(date_start) AS first_day, max(date_start) AS last_day,
        sum(orders_count)::BIGINT AS orders_count
    FROM ({full_summary_sql("D")}) UNPIVOT (value FOR dimension IN (
        currency, payment_system, bank_name, bank_country, cluster, engine, client_name))
    GROUP BY 1, 2, 3"""

SUMMARY_CARD_RECONCILIATION = f"""
    WITH taken AS (
        SELECT created_at, system_name AS currency, {PAN} AS pan
        FROM invoice LEFT JOIN currency_list m ON m.id = currency_id
        WHERE created_at IS NOT NULL AND {IS_H2H}
    )
    SELECT date, coalesce(local, 0) AS summary_orders,
        coalesce(utc, 0) - coalesce(local, 0) AS zone_shift, coalesce(a, 0) AS no_currency,
        coalesce(b, 0) AS no_card, coalesce(utc - a - b, 0) AS card_orders
    FROM (SELECT {_DAY} AS date, count(*) AS local FROM taken GROUP BY 1)
    FULL JOIN (
        SELECT created_at::DATE AS date, count(*) AS utc, count(*) FILTER (currency IS NULL) AS a,
            count(currency) FILTER (pan IS NULL) AS b
        FROM taken GROUP BY 1
    ) USING (date)"""

INVOICE_STATUS_HISTORY = """
    WITH versions AS (
        SELECT id, 0 AS part, 0 AS change_id, NULL AS changed_at, status_id, false AS deleted
        FROM invoice
        UNION
        SELECT id, 1, change_id, changed_at, CASE WHEN op <> 'D' THEN status_id END, op = 'D'
        FROM invoice_change
    ), starts AS (
        SELECT * FROM versions WINDOW w AS (PARTITION BY id ORDER BY part, change_id)
        QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w
            OR status_id IS DISTINCT FROM lag(status_id) OVER w
    )
    SELECT id, row_number() OVER w AS spell_no, status_id, deleted, changed_at AS valid_from,
        lead(changed_at) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY id ORDER BY part, change_id)"""

LATE_CHANGE_PROFILE = """
    WITH ages AS (
        SELECT order_type, (changed_at::DATE - created_at::DATE)::INT AS age_days,
            count(DISTINCT change_id) AS changes, count(DISTINCT id) AS orders
        FROM (
            SELECT 'invoice' AS order_type, * FROM invoice_change
            UNION ALL BY NAME SELECT 'payout' AS order_type, * FROM withdraw_engine_change
        )
        WHERE op <> 'D' AND created_at IS NOT NULL GROUP BY 1, 2
    )
    SELECT a.*, sum(if(b.age_days > a.age_days, b.changes, 0)) / sum(b.changes) AS share_older
    FROM ages a JOIN ages b USING (order_type) GROUP BY ALL"""

CONVERSION_CUBE = f"""
    SELECT date_start, currency, client_name, engine, payment_system, cluster,
        count(*) AS orders_count, count(*) FILTER (status_id = 2) AS success_orders_count,
        success_orders_count / orders_count AS success_rate,
        count(DISTINCT payer_id) AS user_count, coalesce(sum(amount), 0)::DOUBLE AS amount_sum
    FROM (
        SELECT {_MONTH} AS date_start, coalesce(currency, '-') AS currency,
            coalesce(client_name, '-') AS client_name, coalesce(engine, '-') AS engine,
            coalesce(payment_system, '-') AS payment_system, cluster, status_id, payer_id, amount
        FROM ({clustered_invoices_sql()})
    )
    GROUP BY date_start, currency, CUBE (client_name, engine, payment_system, cluster)"""

TOP_REJECTING_BANKS = f"""
    SELECT month, client_name, currency,
        row_number() OVER (
            PARTITION BY month, client_name, currency ORDER BY rejected DESC, bank_name
        )::INT AS bank_rank,
        bank_name, reject_orders, rejected::DOUBLE AS reject_amount_sum
    FROM (
        SELECT date_trunc('month', created_at)::DATE AS month,
            coalesce(client_name, '-') AS client_name, coalesce(currency, '-') AS currency,
            coalesce(bank_name, '-') AS bank_name, count(*) AS reject_orders,
            coalesce(sum(amount), 0) AS rejected
        FROM ({ENRICHED_INVOICES}) WHERE status_id IS DISTINCT FROM 2 GROUP BY 1, 2, 3, 4
    )
    QUALIFY bank_rank <= 5"""

CHECKOUT_RETRY_CONVERSION = f"""
    WITH tries AS (
        SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
        FROM invoice WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
        WINDOW w AS (PARTITION BY payer_id, client_id, currency_id, amount ORDER BY created_at, id)
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (
            PARTITION BY payer_id, client_id, currency_id, amount ORDER BY created_at, id
        ) AS checkout
        FROM tries
    ), runs AS (
        SELECT client_id, min({_MONTH}) AS month, count(*) AS n,
            count(*) FILTER (opens AND status_id = 2) > 0 AS at_once,
            count(*) FILTER (status_id = 2) > 0 AS paid
        FROM numbered GROUP BY payer_id, client_id, currency_id, amount, checkout
    )
    SELECT client_id, month, count(*) AS checkouts, sum(n)::BIGINT AS tries,
        count(*) FILTER (at_once) AS first_try_paid,
        count(*) FILTER (paid AND NOT at_once) AS recovered,
        count(*) FILTER (paid) / count(*) AS conversion
    FROM runs GROUP BY 1, 2"""

ENGINE_SUCCESS_ROLLING = f"""
    WITH daily AS (
        SELECT engine_id, {_DAY} AS date, count(*) AS n, count(*) FILTER (status_id = 2) AS paid
        FROM invoice WHERE created_at IS NOT NULL GROUP BY 1, 2
    )
    SELECT a.engine_id, a.date, a.n AS orders_count, a.paid / a.n AS success_rate,
        coalesce(sum(b.n), 0)::BIGINT AS prior_orders, sum(b.paid) / sum(b.n) AS prior_success_rate
    FROM daily a LEFT JOIN daily b
        ON a.engine_id IS NOT DISTINCT FROM b.engine_id AND a.date - b.date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4"""

CLOSE_TIME_PERCENTILES = f"""
    SELECT order_type, engine_id, month, n AS finished_count, times[(50 * n + 99) // 100] AS p50,
        times[(90 * n + 99) // 100] AS p90, times[(99 * n + 99) // 100] AS p99
    FROM (
        SELECT order_type, engine_id, {_MONTH} AS month, count(*) AS n,
            list_sort(list({microseconds_between()} / 1e6)) AS times
        FROM ({_ALL_ORDERS}) WHERE created_at IS NOT NULL AND finished_at IS NOT NULL
        GROUP BY 1, 2, 3
    )"""

OPEN_ORDERS_BACKLOG = f"""
    SELECT order_type, engine_id, day::DATE AS date, count(*) AS open_count,
        count(*) FILTER (opened < day) AS carried_count
    FROM (
        SELECT *, {to_moscow_time("created_at")} AS opened, {to_moscow_time("finished_at")} AS closed
        FROM ({_ALL_ORDERS})
    ), generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-09-03', INTERVAL 1 DAY) days(day)
    WHERE opened < day + INTERVAL 1 DAY AND (closed IS NULL OR closed >= day + INTERVAL 1 DAY)
    GROUP BY 1, 2, 3"""

PAYOUT_ENGINE_FAILOVER = """
    SELECT engine_id AS from_engine_id, to_engine_id, count(*) AS handovers,
        count(*) FILTER (next_status = 4) AS rescued, rescued / handovers AS rescue_rate
    FROM (
        SELECT *, lead(id) OVER w AS next_id, lead(engine_id) OVER w AS to_engine_id,
            lead(status_id) OVER w AS next_status
        FROM withdraw_engine WHERE order_id IS NOT NULL AND created_at IS NOT NULL
        WINDOW w AS (PARTITION BY order_id ORDER BY created_at, id)
    )
    WHERE next_id IS NOT NULL AND status_id IS DISTINCT FROM 4 GROUP BY 1, 2"""

CLIENT_NET_FLOW = f"""
    SELECT *, payin_sum - payout_sum AS net,
        sum(payin_sum - payout_sum) OVER (PARTITION BY client_id, currency_id ORDER BY date)
            AS balance
    FROM (
        SELECT client_id, currency_id, {_DAY} AS date, coalesce(sum(payin), 0) AS payin_sum,
            coalesce(sum(payout), 0) AS payout_sum
        FROM (
            SELECT *, amount AS payin FROM invoice WHERE status_id = 2
            UNION ALL BY NAME SELECT *, amount AS payout FROM withdraw_engine WHERE status_id = 4
        )
        WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
    )"""

CARD_FLOW_BALANCE = f"""
    SELECT pan, currency, count(*) FILTER (order_type = 'payin') AS payin_orders,
        count(*) FILTER (order_type = 'payout') AS payout_orders,
        coalesce(sum(amount) FILTER (order_type = 'payin' AND status_id = 2), 0) AS payin_amount,
        coalesce(sum(amount) FILTER (order_type = 'payout' AND status_id = 4), 0) AS payout_amount,
        payin_amount - payout_amount AS net_amount, min(processing_date) AS first_day,
        max(processing_date) AS last_day, count(DISTINCT processing_date) AS active_days
    FROM ({CARD_ORDERS_UNION}) WHERE pan IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2"""

PAYOUT_ORDER_OUTCOMES = f"""
    SELECT coalesce(w.id, a.order_id) AS order_id, w.id IS NOT NULL AS known_order,
        count(a.id) AS attempts, count(*) FILTER (status_id = 4) AS successes,
        coalesce(sum(amount) FILTER (status_id = 4), 0) AS paid_amount,
        CASE WHEN successes > 1 THEN 'paid_repeatedly' WHEN successes = 1 THEN 'paid'
            WHEN attempts > 0 THEN 'unpaid' ELSE 'untried' END AS outcome,
        {microseconds_between("min(created_at)", "min(finished_at) FILTER (status_id = 4)")} / 1e6
            AS seconds_to_paid
    FROM withdraw w FULL JOIN withdraw_engine a ON a.order_id = w.id
    WHERE coalesce(w.id, a.order_id) IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_CHARGES = f"""
    SELECT id, lag(id) OVER w AS previous_id, pan, amount,
        {microseconds_between("lag(created_at) OVER w", "created_at")} / 1e6 AS gap_seconds
    FROM ({INVOICES_WITH_CARD})
    WHERE status_id = 2 AND created_at IS NOT NULL AND client_id IS NOT NULL
        AND currency_id IS NOT NULL AND amount IS NOT NULL
    WINDOW w AS (PARTITION BY pan, client_id, currency_id, amount ORDER BY created_at, id)
    QUALIFY gap_seconds <= 600"""

CARD_VELOCITY = f"""
    WITH used AS ({INVOICES_WITH_CARD})
    SELECT a.id, a.pan,
        count(*) FILTER (b.created_at > a.created_at - INTERVAL 1 HOUR) AS orders_1h,
        count(*) AS orders_24h, count(*) FILTER (b.status_id IS DISTINCT FROM 2) AS rejects_24h
    FROM used a JOIN used b ON a.pan = b.pan
        AND b.created_at <= a.created_at AND b.created_at > a.created_at - INTERVAL 24 HOUR
    GROUP BY 1, 2"""

PAYOUT_LAST_PAYIN = f"""
    SELECT a.id AS attempt_id, w.recipient AS pan, i.id AS invoice_id, i.payer_id,
        {microseconds_between("i.created_at", "a.created_at")} / 1e6 AS gap_seconds
    FROM withdraw_engine a LEFT JOIN withdraw w ON w.id = a.order_id
    LEFT JOIN ({INVOICES_WITH_CARD} AND status_id = 2) i
        ON i.pan = w.recipient AND i.created_at <= a.created_at
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY i.created_at DESC, i.id DESC) = 1"""

PAYER_COHORT_RETENTION = f"""
    WITH orders AS (
        SELECT client_id, payer_id, {_WEEK} AS week,
            min(week) OVER (PARTITION BY client_id, payer_id) AS cohort_week
        FROM invoice WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
    ), sized AS (
        SELECT *, count(DISTINCT payer_id) OVER (PARTITION BY client_id, cohort_week) AS cohort_size
        FROM orders
    )
    SELECT client_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
        count(DISTINCT payer_id) AS active_payers, cohort_size,
        active_payers / cohort_size AS retention
    FROM sized GROUP BY 1, 2, 3, 5"""

PAYER_CLUSTER_AT_ORDER = f"""
    SELECT id, payer_id, order_number, {cluster("order_number")} AS cluster
    FROM invoice LEFT JOIN (
        SELECT id, row_number() OVER (PARTITION BY payer_id ORDER BY created_at, id) AS order_number
        FROM invoice WHERE payer_id IS NOT NULL AND created_at >= {HISTORY_START}
    ) USING (id)"""

PAYER_CLUSTER_TRANSITIONS = f"""
    SELECT month, {cluster("low")} AS from_cluster, {cluster("high")} AS to_cluster,
        count(*) AS payers, sum(high - low)::BIGINT AS orders_count
    FROM (
        SELECT {_MONTH} AS month, min(order_number) - 1 AS low, max(order_number) AS high
        FROM invoice JOIN ({PAYER_CLUSTER_AT_ORDER}) USING (id, payer_id)
        WHERE order_number IS NOT NULL GROUP BY payer_id, 1
    )
    GROUP BY 1, 2, 3"""

PAYER_LIST_NEAR_MATCHES = r"""
    WITH ids AS (
        SELECT payer_id, count(id) AS orders,
            ltrim(regexp_replace(lower(trim(payer_id, ' "' || chr(39) || chr(9))), '\.0$', ''), '0')
                AS plain
        FROM (SELECT payer_id, id FROM invoice UNION ALL SELECT payer_id, NULL FROM payer_list)
        WHERE payer_id <> '' GROUP BY payer_id
    )
    SELECT l.payer_id AS listed_id, count(p.payer_id) AS candidates,
        first(p.payer_id ORDER BY p.orders DESC, p.payer_id) AS suggested_id,
        max(p.orders) AS orders_count
    FROM ids l LEFT JOIN ids p ON p.plain = l.plain AND p.orders > 0
    WHERE l.orders = 0 GROUP BY 1"""

AMOUNT_OUTLIERS = """
    SELECT id, client_id, currency_id, amount,
        quantile_disc(amount, 0.5) OVER (PARTITION BY client_id, currency_id) AS usual_amount
    FROM invoice WHERE amount > 0 QUALIFY amount >= 100 * usual_amount::DECIMAL(38,2)"""

DAILY_RESTATEMENTS = f"""
    WITH versions AS (
        SELECT *, {_DAY} AS date, status_id IS NOT DISTINCT FROM 2 AS paid,
            lead(changed_at) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST) AS replaced_at
        FROM (SELECT DISTINCT * FROM invoice_change UNION ALL BY NAME SELECT * FROM invoice)
    )
    SELECT {moscow_period("day", "moment")} AS change_date, date, currency_id,
        sum(sign)::BIGINT AS orders_change,
        sum(sign * paid::INT)::BIGINT AS successes_change,
        coalesce(sum(sign * amount::DECIMAL(28,2)) FILTER (paid), 0) AS success_amount_change
    FROM (
        SELECT changed_at AS moment, 1 AS sign, * FROM versions
        UNION ALL SELECT replaced_at, -1, * FROM versions
    )
    WHERE date < change_date AND op IS DISTINCT FROM 'D'
    GROUP BY 1, 2, 3
    HAVING orders_change <> 0 OR successes_change <> 0 OR success_amount_change <> 0"""

CONVERSION_CHANGE_DRIVERS = f"""
    WITH cells AS (
        SELECT date_start AS month, dimension, value,
            sum(orders_count) / sum(sum(orders_count)) OVER (PARTITION BY date_start, dimension)
                AS share,
            sum(success_orders_count) / sum(orders_count) AS rate
        FROM ({INVOICE_SUMMARY_MONTH}) UNPIVOT (value FOR dimension IN (
            currency, payment_system, bank_name, bank_country, cluster, engine, client_name))
        GROUP BY 1, 2, 3
    ), earlier AS (
        SELECT (month + INTERVAL 1 MONTH)::DATE AS month, * EXCLUDE (month) FROM cells
    ), paired AS (
        SELECT month, dimension, value, coalesce(c.share, 0) AS share,
            coalesce(e.share, 0) AS previous_share, c.rate, e.rate AS previous_rate
        FROM cells c FULL JOIN earlier e USING (month, dimension, value)
    )
    SELECT *,
        (share - previous_share) * (coalesce(rate, previous_rate) + coalesce(previous_rate, rate))
            / 2 AS mix_effect,
        coalesce(rate - previous_rate, 0) * (share + previous_share) / 2 AS rate_effect
    FROM paired WHERE month IN (SELECT month FROM cells INTERSECT SELECT month FROM earlier)"""

ENGINE_OUTAGES = f"""
    WITH days AS (
        SELECT engine_id, {_DAY} AS date, count(*) AS n, count(*) FILTER (status_id = 2) AS k
        FROM invoice WHERE created_at IS NOT NULL GROUP BY 1, 2
    ), tested AS (
        SELECT d.*, sum(b.k) / sum(b.n) AS usual, (d.k + sum(b.k)) / (d.n + sum(b.n)) AS pooled,
            1 / d.n + 1 / sum(b.n) AS thinness
        FROM days d JOIN days b ON b.engine_id IS NOT DISTINCT FROM d.engine_id
            AND b.date BETWEEN d.date - 28 AND d.date - 1
        GROUP BY d.engine_id, d.date, d.n, d.k
    ), bad AS (
        SELECT *, date - row_number() OVER (PARTITION BY engine_id ORDER BY date)::INT AS run
        FROM tested
        WHERE usual > k / n AND usual - k / n >= 3 * sqrt(pooled * (1 - pooled) * thinness)
    )
    SELECT engine_id, min(date) AS first_day, max(date) AS last_day, sum(n)::BIGINT AS orders_count,
        sum(k) / sum(n) AS success_rate, round(sum(usual * n - k), 6) AS lost_orders
    FROM bad GROUP BY engine_id, run"""

ENGINE_PEAK_LOAD = f"""
    WITH orders AS (SELECT * FROM ({_ALL_ORDERS}) WHERE created_at < finished_at
    ), midnights AS (
        SELECT DISTINCT order_type, engine_id, timezone('UTC', timezone('Europe/Moscow',
            unnest(range({_DAY} + INTERVAL 1 DAY, {to_moscow_time("finished_at")}, INTERVAL 1 DAY))
        )) AS moment
        FROM orders
    ), readings AS (
        SELECT order_type, engine_id, created_at AS moment, 1 AS arrivals FROM orders
        UNION ALL SELECT *, 0 FROM midnights
    )
    SELECT order_type, engine_id, {moscow_period("day", "moment")} AS date,
        sum(arrivals)::BIGINT AS orders_count, max((
            SELECT count(*) FROM orders o
            WHERE o.order_type = r.order_type AND o.engine_id IS NOT DISTINCT FROM r.engine_id
                AND o.created_at <= r.moment AND r.moment < o.finished_at
        )) AS peak_in_flight
    FROM readings r GROUP BY 1, 2, 3"""

CARD_TESTING_ADDRESSES = f"""
    SELECT payer_ip, created_at::DATE AS date, count(*) AS orders_count,
        count(DISTINCT pan) AS cards,
        cards - count(DISTINCT pan) FILTER (status_id = 2) AS failed_cards
    FROM ({INVOICES_WITH_CARD}) WHERE created_at IS NOT NULL AND payer_ip NOT IN ('', 'unknown')
    GROUP BY 1, 2 HAVING failed_cards >= 3"""

CLIENT_PAYER_CONCENTRATION = f"""
    WITH payers AS (
        SELECT client_id, currency_id, {_MONTH} AS month, sum(amount) AS paid
        FROM invoice
        WHERE status_id = 2 AND amount > 0 AND payer_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY 1, 2, 3, payer_id
    )
    SELECT client_id, currency_id, month, count(*) AS payers, sum(paid) AS paid_amount,
        max(share) AS top_payer_share, round(1 / sum(share * share), 6) AS effective_payers
    FROM (
        SELECT *, paid / sum(paid) OVER (PARTITION BY client_id, currency_id, month) AS share
        FROM payers
    )
    GROUP BY 1, 2, 3"""

PAYER_REPEAT_CURVE = f"""
    WITH orders AS (
        SELECT client_id, payer_id, {_DAY} AS day,
            min(day) OVER (PARTITION BY client_id, payer_id) AS first_day, max(day) OVER () AS today
        FROM invoice WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
    ), payers AS (
        SELECT client_id, (min(day - first_day) FILTER (day > first_day))::INT AS back_after,
            max(today - first_day) AS watched
        FROM orders GROUP BY client_id, payer_id
    ), steps AS (
        SELECT d.client_id, days, count(*) AS waiting_payers,
            count(*) FILTER (back_after = days) AS returning_payers
        FROM (SELECT DISTINCT client_id, back_after AS days FROM payers) d JOIN payers p
            ON p.client_id IS NOT DISTINCT FROM d.client_id
            AND coalesce(back_after, watched) >= days
        GROUP BY 1, 2
    )
    SELECT *, round(1 - product(1 - returning_payers / waiting_payers)
        OVER (PARTITION BY client_id ORDER BY days), 9) AS returned_share
    FROM steps"""
