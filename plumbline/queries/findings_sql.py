"""DuckDB reference queries for findings and findings reports."""

from plumbline.queries.checks_sql import (
    DATA_FRESHNESS,
    DETECT_PATTERNS,
    outlier_scan_sql,
)
from plumbline.queries.keys_sql import CHECK_DECLARED_KEYS
from plumbline.queries.sql_parts import (
    DATED_FINDINGS,
    SNAPSHOT_TABLES,
    RAW_FINDINGS,
    LIVE_TABLES,
    AS_OF_TIMESTAMP,
    PAYMENTS,
    USING_COLUMN_KEY,
    TYPED_FINDINGS,
    to_basis_points,
    over,
    pct,
    row_counts,
    run,
    is_spike,
    two_run_history,
)

_SEVERITY_RANK = (
    "CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 END"
)


def _detect_findings_sql(history: str) -> str:
    empty_rate = pct("empty_string_count", "row_count - null_count")
    return f"""(
        WITH h AS MATERIALIZED (FROM {history}), c AS {run(1, "h")}, b AS {run(2, "h")},
        found AS (
            SELECT table_name, column_name, if(b.data_type IS NULL, 'LOW', 'HIGH') AS severity,
                'schema_change' AS category,
                c.data_type AS current_value, b.data_type AS baseline_value
            FROM c FULL JOIN b {USING_COLUMN_KEY}
            WHERE c.data_type IS DISTINCT FROM b.data_type AND EXISTS (FROM b)
            UNION ALL
            SELECT table_name, column_name,
                if({to_basis_points("c.null_pct")} >= 10 * {to_basis_points("b.null_pct")}, 'HIGH', 'MEDIUM'),
                'null_anomaly', printf('%.2f', c.null_pct), printf('%.2f', b.null_pct)
            FROM c JOIN b {USING_COLUMN_KEY} WHERE {is_spike("c.null_pct", "b.null_pct")}
            UNION ALL
            SELECT table_name, NULL, 'MEDIUM', 'row_count', c.row_count::TEXT, b.row_count::TEXT
            FROM {row_counts("c")} c JOIN {row_counts("b")} b USING (table_name)
            WHERE {over("abs(c.row_count - b.row_count)", "b.row_count")}
            UNION ALL
            SELECT table_name, column_name, 'MEDIUM', 'empty_strings',
                printf('%.2f', {empty_rate}), NULL
            FROM c WHERE row_count > null_count AND {empty_rate} > 30
            UNION ALL
            SELECT table_name, column_name, 'LOW', 'all_null', null_count::TEXT, NULL
            FROM c WHERE row_count > 0 AND null_count = row_count)
        SELECT *, (SELECT max(profiled_at) FROM h) AS detected_at FROM found)"""


# The next five queries omit the ID, message and detail columns because they are free-form.
DETECT_FINDINGS = f"SELECT * FROM {_detect_findings_sql('dq_history')}"

DETECT_VALUE_FINDINGS = f"""
    SELECT * REPLACE (current_value::TEXT AS current_value), {AS_OF_TIMESTAMP} AS detected_at
    FROM (
        SELECT table_name, column_name, 'LOW' AS severity, 'outliers' AS category,
            below_count + above_count AS current_value
        FROM {outlier_scan_sql(LIVE_TABLES | PAYMENTS)}
        UNION ALL
        SELECT table_name, column_name, 'LOW', 'pattern', violation_count FROM ({DETECT_PATTERNS})
        UNION ALL
        SELECT table_name, column_name, 'MEDIUM', 'freshness', hours_since FROM ({DATA_FRESHNESS})
        WHERE table_name <> 'staging_traits') found
    WHERE found.current_value > 0
"""

FINDINGS_TABLE = f"""
    SELECT table_name, column_name, 'HIGH' AS severity, 'fk_mismatch' AS category,
        bad_rows::TEXT AS current_value, NULL::TEXT AS baseline_value, {AS_OF_TIMESTAMP} AS detected_at
    FROM ({CHECK_DECLARED_KEYS}) JOIN dq_catalog USING (table_name)
    WHERE table_schema = 'shop' AND key_kind = 'foreign' AND NOT holds
"""

PROFILE_AND_REPORT = f"""
    SELECT * FROM {_detect_findings_sql(two_run_history(SNAPSHOT_TABLES, LIVE_TABLES))} WHERE category <> 'all_null'
    UNION ALL
    SELECT * FROM ({FINDINGS_TABLE}) WHERE table_name IN ('shop_orders', 'shop_customers')
"""

AUDIT_SCHEMA = f"""
    SELECT * FROM {_detect_findings_sql(two_run_history(SNAPSHOT_TABLES, LIVE_TABLES | PAYMENTS))} WHERE category <> 'all_null'
    UNION ALL BY NAME SELECT * FROM ({FINDINGS_TABLE}) WHERE starts_with(table_name, 'shop_')
    UNION ALL BY NAME SELECT * FROM ({DETECT_VALUE_FINDINGS})
"""

FINDINGS_EXPORT = f"SELECT * FROM {RAW_FINDINGS}"

FINDINGS_LOAD = f"""
    SELECT * EXCLUDE (written_time) FROM {TYPED_FINDINGS}
    WHERE severity IN ('HIGH', 'MEDIUM') AND (written_time IS NULL OR detected_at IS NOT NULL)
"""

FINDINGS_BY_SEVERITY = f"SELECT * FROM {DATED_FINDINGS} WHERE severity = 'HIGH'"

FINDINGS_REPORT = f"""
    SELECT
        row_number() OVER (
            ORDER BY {_SEVERITY_RANK} NULLS LAST, table_name NULLS LAST, column_name NULLS LAST, finding_id
        ) AS report_position,
        finding_id, severity, table_name, column_name, category, message
    FROM {RAW_FINDINGS}
"""

FINDINGS_ROLLUP = f"""
    SELECT
        CASE grouping(detected_on, table_name, category)
            WHEN 0 THEN 'category' WHEN 1 THEN 'table' WHEN 3 THEN 'day' ELSE 'total'
        END AS group_level,
        detected_on, table_name, category,
        count(*) AS finding_count,
        count(*) FILTER (severity = 'HIGH') AS high_count,
        count(*) FILTER (severity = 'MEDIUM') AS medium_count,
        count(*) FILTER (severity = 'LOW') AS low_count,
        count(*) FILTER ({_SEVERITY_RANK} IS NULL) AS other_count
    FROM (SELECT DISTINCT *, detected_at::DATE AS detected_on FROM {DATED_FINDINGS})
    GROUP BY ROLLUP (detected_on, table_name, category)
"""

FINDINGS_TRACKER = f"""
    SELECT table_name, column_name, category,
        min(detected_at) AS first_seen, max(detected_at) AS last_seen,
        count(DISTINCT detected_at) AS runs_seen,
        arg_min(severity, {_SEVERITY_RANK}) AS worst_severity,
        CASE WHEN min(age) > 1 THEN 'resolved' WHEN max(age) = 1 THEN 'new'
            WHEN bool_or(age = 2) THEN 'ongoing' ELSE 'reopened' END AS state
    FROM (SELECT *, dense_rank() OVER (ORDER BY detected_at DESC) AS age FROM {DATED_FINDINGS})
    GROUP BY table_name, column_name, category
"""
