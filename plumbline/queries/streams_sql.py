"""DuckDB reference queries for the final results of the streaming checks."""

from plumbline.queries.history_sql import HISTORY_MERGE
from plumbline.queries.sql_parts import (
    DATED_FINDINGS,
    AS_OF_TIMESTAMP,
    UUID_PATTERN,
    growth_ratio,
    pct,
    profile,
    is_spike,
)

# The distinct count is excluded because it is approximate.
STREAM_PROFILE = f"""
    SELECT column_name, row_count, null_count, null_pct, min_value, max_value, empty_string_count
    FROM {profile({"shop_orders": "shop_orders"})}
"""

STREAM_WINDOW_CHECKS = f"""
    SELECT date_trunc('hour', created_at) AS window_start, count(*) AS row_count,
        count(*) - count(email) AS null_emails,
        count(*) FILTER (status = '') AS empty_statuses,
        count(*) FILTER (amount NOT BETWEEN -110 AND 210) AS outlier_amounts,
        {pct("null_emails", "row_count")} AS email_null_pct,
        email_null_pct::DECIMAL(5, 2) > 0.3 AS null_drift,
        coalesce({pct("empty_statuses", "count(status)")} > 30, false) AS empty_strings
    FROM shop_orders WHERE created_at IS NOT NULL GROUP BY window_start
"""

STREAM_UNIQUE = """
    SELECT id, count(*) AS n_records, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM shop_orders GROUP BY id HAVING count(id) > 1
"""

STREAM_ORPHANS = """
    SELECT loaded_at::DATE AS load_day, customer_id AS orphaned_value, count(*) AS orphaned_count
    FROM shop_orders ANTI JOIN shop_customers c ON customer_id = c.id
    WHERE customer_id IS NOT NULL GROUP BY ALL
"""

STREAM_UNMATCHED_PAYMENTS = """
    SELECT id AS payment_id, order_id, loaded_at AS payment_loaded_at, order_loaded_at,
        if(order_loaded_at IS NULL, 'order_missing', 'order_late') AS violation_type
    FROM shop_payments
    LEFT JOIN (
        SELECT id AS order_id, min(loaded_at) AS order_loaded_at FROM shop_orders GROUP BY id
    ) USING (order_id)
    WHERE order_id IS NOT NULL AND coalesce(order_loaded_at > loaded_at + INTERVAL 1 HOUR, true)
"""

STREAM_QUARANTINE = f"""
    SELECT * FROM (
        SELECT id, order_id, amount, txn_ref, loaded_at,
            if(order_id IS NULL, ['order_id_null'], [])
            || if(amount NOT BETWEEN -110 AND 210, ['amount_outlier'], [])
            || if(fx_rate < 0 OR fx_rate > 10 OR isnan(fx_rate), ['fx_rate_outlier'], [])
            || if(NOT regexp_full_match(txn_ref, '|{UUID_PATTERN}'), ['txn_ref_pattern'], []) AS reasons
        FROM shop_payments)
    WHERE len(reasons) > 0
"""

STREAM_LOAD_GAPS = f"""
    WITH loads AS (
        SELECT DISTINCT channel, loaded_at AS last_loaded FROM shop_orders
        WHERE channel IS NOT NULL AND loaded_at <= {AS_OF_TIMESTAMP}),
    gaps AS (
        SELECT *, lead(last_loaded) OVER (PARTITION BY channel ORDER BY last_loaded) AS resumed_at
        FROM loads)
    SELECT *, date_diff('hour', last_loaded, coalesce(resumed_at, {AS_OF_TIMESTAMP})) AS gap_hours
    FROM gaps WHERE gap_hours > 48
"""

STREAM_DRIFT_ALERTS = f"""
    WITH merged AS MATERIALIZED ({HISTORY_MERGE})
    SELECT c.table_name, c.column_name, c.profiled_at, b.profiled_at AS baseline_at,
        c.null_pct AS current_null_pct, b.null_pct AS baseline_null_pct,
        {growth_ratio("c.null_pct", "b.null_pct")} AS multiplier
    FROM merged c
    ASOF JOIN merged b ON c.table_name = b.table_name AND c.column_name = b.column_name
        AND c.profiled_at > b.profiled_at
    WHERE {is_spike("c.null_pct", "b.null_pct")}
"""

STREAM_FINDINGS_ALERTS = f"""
    SELECT detected_at::DATE AS alert_day, table_name, category,
        count(DISTINCT finding_id) AS finding_count, min(detected_at) AS first_detected
    FROM {DATED_FINDINGS} WHERE severity = 'HIGH' GROUP BY ALL
"""
