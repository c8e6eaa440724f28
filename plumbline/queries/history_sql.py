"""DuckDB SQL for the profile history checks and reports."""

from plumbline.queries.profiling_sql import PROFILE_TABLE
from plumbline.queries.sql_parts import (
    AS_OF_TIMESTAMP,
    USING_COLUMN_KEY,
    growth_ratio,
    over,
    pct,
    row_counts,
    run,
    is_spike,
    two_run_history,
)

_CURRENT_BASELINE_JOIN = f"{run(1)} c JOIN {run(2)} b {USING_COLUMN_KEY}"
_NON_NULL_COUNT = "c.row_count - c.null_count"
_ROW_COUNT_DELTA = "c.row_count - b.row_count"


def _numbered_runs_sql(history: str) -> str:
    return f"(SELECT *, dense_rank() OVER (ORDER BY profiled_at) AS n FROM {history})"


def _failures_sql(history: str) -> str:
    """Build a subquery that applies the combined drift checks to each run against the previous run."""
    return f"""(
        WITH h AS MATERIALIZED {_numbered_runs_sql(history)},
        before AS (SELECT * REPLACE (n + 1 AS n) FROM h),
        found AS (
            SELECT n, table_name, column_name, 'null_drift' AS check_type,
                {growth_ratio("c.null_pct", "b.null_pct")} AS metric,
                NULL AS baseline_type, NULL AS current_type
            FROM h c JOIN before b USING (n, table_name, column_name)
            WHERE {is_spike("c.null_pct", "b.null_pct")}
            UNION ALL
            SELECT DISTINCT n, table_name, NULL, 'row_count_anomaly',
                {pct(_ROW_COUNT_DELTA, "b.row_count", 1)}, NULL, NULL
            FROM h c JOIN before b USING (n, table_name, column_name)
            WHERE {over(f"abs({_ROW_COUNT_DELTA})", "b.row_count")}
            UNION ALL
            SELECT n, table_name, column_name, 'empty_strings',
                {pct("c.empty_string_count", _NON_NULL_COUNT, 1)}, NULL, NULL
            FROM h c WHERE {over("c.empty_string_count", _NON_NULL_COUNT)}
            UNION ALL
            SELECT n, table_name, column_name, 'schema_drift', NULL, b.data_type, c.data_type
            FROM before b LEFT JOIN h c USING (n, table_name, column_name)
            WHERE c.data_type IS DISTINCT FROM b.data_type)
        SELECT profiled_at, found.* EXCLUDE (n)
        FROM found JOIN (SELECT DISTINCT n, profiled_at FROM h) USING (n))"""


MONITORED_HISTORY = two_run_history(
    {"orders": "prev_orders", "customers": "prev_customers"},
    {"orders": "shop_orders", "customers": "shop_customers"},
)

# These two queries omit the message column because it is free-form text.
CHECK_ALL = f"""
    SELECT * EXCLUDE (profiled_at) FROM {_failures_sql("dq_history")}
    WHERE profiled_at = (SELECT max(profiled_at) FROM dq_history)
"""
MONITOR_CHANGES = f"""
    SELECT * EXCLUDE (baseline_type, current_type) FROM {_failures_sql(MONITORED_HISTORY)}
"""

DRIFT_BACKFILL = (
    f"SELECT * EXCLUDE (baseline_type, current_type) FROM {_failures_sql('dq_history')}"
)

HISTORY_MERGE = """
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM (FROM dq_history UNION ALL BY NAME FROM dq_arrivals)
    WHERE table_name IS NOT NULL AND column_name IS NOT NULL AND profiled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, column_name, profiled_at
        ORDER BY received_at DESC NULLS LAST, delivery_id DESC) = 1
"""

APPEND_PROFILE = f"""
    WITH fresh AS ({PROFILE_TABLE})
    SELECT h.* FROM dq_history h ANTI JOIN fresh USING (table_name, column_name, profiled_at)
    UNION ALL FROM fresh
"""

LATEST_PROFILE = f"SELECT * FROM {run(1)}"
BASELINE_PROFILE = f"SELECT * FROM {run(2)}"
TABLE_ROW_COUNTS = f"SELECT * FROM {row_counts('dq_history')}"

BASELINE_PER_TABLE = """
    SELECT *, max(profiled_at) OVER (PARTITION BY table_name) AS current_at FROM dq_history
    QUALIFY dense_rank() OVER (PARTITION BY table_name ORDER BY profiled_at DESC) = 2
"""

NULL_DRIFT = f"""
    SELECT table_name, column_name, c.null_pct AS current_null_pct, b.null_pct AS baseline_null_pct,
        {growth_ratio("c.null_pct", "b.null_pct")} AS multiplier
    FROM {_CURRENT_BASELINE_JOIN} WHERE {is_spike("c.null_pct", "b.null_pct")}
"""

ROW_COUNT_ANOMALY = f"""
    SELECT table_name, c.row_count AS current_count, b.row_count AS baseline_count,
        {pct(_ROW_COUNT_DELTA, "b.row_count", 1)} AS change_pct
    FROM {row_counts(run(1))} c JOIN {row_counts(run(2))} b USING (table_name)
    WHERE {over(f"abs({_ROW_COUNT_DELTA})", "b.row_count")}
"""

PROFILE_FRESHNESS = f"""
    SELECT max(profiled_at) AS last_profiled, {AS_OF_TIMESTAMP} AS as_of,
        date_diff('hour', last_profiled, as_of) AS hours_since_profile
    FROM dq_history HAVING hours_since_profile > 48
"""

EMPTY_STRING_RATE = f"""
    SELECT table_name, column_name, empty_string_count, {_NON_NULL_COUNT} AS non_null_count,
        {pct("empty_string_count", _NON_NULL_COUNT)} AS empty_string_pct
    FROM {run(1)} c WHERE empty_string_count > 0 AND non_null_count > 0 AND empty_string_pct > 30
"""

SCHEMA_DRIFT = f"""
    SELECT table_name, column_name,
        CASE WHEN b.data_type IS NULL THEN 'column_added'
            WHEN c.data_type IS NULL THEN 'column_removed' ELSE 'type_changed' END AS drift_type,
        b.data_type AS baseline_type, c.data_type AS current_type
    FROM {run(1)} c FULL JOIN {run(2)} b {USING_COLUMN_KEY}
    WHERE c.data_type IS DISTINCT FROM b.data_type AND EXISTS {run(2)}
"""
COLUMNS_ADDED = f"SELECT * FROM ({SCHEMA_DRIFT}) WHERE drift_type = 'column_added'"
COLUMNS_REMOVED = f"SELECT * FROM ({SCHEMA_DRIFT}) WHERE drift_type = 'column_removed'"
COLUMN_TYPES_CHANGED = (
    f"SELECT * FROM ({SCHEMA_DRIFT}) WHERE drift_type = 'type_changed'"
)

RANGE_DRIFT = f"""
    SELECT table_name, column_name,
        b.min_value AS baseline_min, c.min_value AS current_min,
        b.max_value AS baseline_max, c.max_value AS current_max,
        coalesce(c.min_value < b.min_value, false) AS min_fell,
        coalesce(c.max_value > b.max_value, false) AS max_rose
    FROM {_CURRENT_BASELINE_JOIN} WHERE min_fell OR max_rose
"""

UNIQUENESS_LOST = f"""
    SELECT table_name, column_name, {_NON_NULL_COUNT} AS non_null_count, c.distinct_count,
        non_null_count - c.distinct_count AS surplus_rows
    FROM {_CURRENT_BASELINE_JOIN}
    WHERE b.distinct_count > 0 AND b.distinct_count = b.row_count - b.null_count
        AND surplus_rows > 0
"""

ALL_NULL_COLUMNS = f"""
    SELECT table_name, column_name, row_count,
        (SELECT max(profiled_at) FROM dq_history h
            WHERE h.table_name = c.table_name AND h.column_name = c.column_name
                AND h.null_count < h.row_count) AS last_filled_at
    FROM {run(1)} c WHERE row_count > 0 AND null_count = row_count
"""

PROFILE_COVERAGE = """
    WITH runs AS (SELECT DISTINCT profiled_at FROM dq_history),
    seen AS (
        SELECT table_name, min(profiled_at) AS first_profiled, max(profiled_at) AS last_profiled,
            count(DISTINCT profiled_at) AS runs_present
        FROM dq_history GROUP BY ALL)
    SELECT seen.*,
        count(*) - runs_present AS runs_missed,
        date_diff('hour', last_profiled, max(profiled_at)) AS hours_behind,
        hours_behind > 48 AS is_stale
    FROM seen JOIN runs ON profiled_at >= first_profiled
    GROUP BY table_name, first_profiled, last_profiled, runs_present
"""

FAILURE_STREAKS = f"""
    WITH c AS {_numbered_runs_sql("dq_history")},
    failed AS (
        SELECT *, 'empty_strings' AS check_type FROM c WHERE {over("empty_string_count", _NON_NULL_COUNT)}
        UNION ALL SELECT *, 'all_null' FROM c WHERE row_count > 0 AND null_count = row_count),
    grouped AS (
        SELECT *, n - row_number() OVER (
            PARTITION BY table_name, column_name, check_type ORDER BY n) AS streak
        FROM failed)
    SELECT table_name, column_name, check_type,
        min(profiled_at) AS first_failed, max(profiled_at) AS last_failed, count(*) AS run_count,
        max(n) = (SELECT max(n) FROM c) AS is_open
    FROM grouped GROUP BY table_name, column_name, check_type, streak
"""

SCHEMA_VERSIONS = """
    WITH h AS (
        SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY profiled_at) AS n
        FROM dq_history),
    spans AS (
        SELECT table_name, column_name, data_type, min(profiled_at) AS valid_from, max(n) + 1 AS n
        FROM (
            SELECT *, n - row_number() OVER (
                PARTITION BY table_name, column_name, data_type ORDER BY n) AS span
            FROM h)
        GROUP BY table_name, column_name, data_type, span)
    SELECT table_name, column_name,
        (row_number() OVER (PARTITION BY table_name, column_name ORDER BY n))::INT AS version,
        spans.data_type, valid_from, runs.profiled_at AS valid_to,
        CASE WHEN h.data_type IS NOT NULL THEN 'type_changed'
            WHEN valid_to IS NOT NULL THEN 'column_removed' END AS ended_by
    FROM spans
    LEFT JOIN (SELECT DISTINCT table_name, n, profiled_at FROM h) runs USING (table_name, n)
    LEFT JOIN h USING (table_name, column_name, n)
"""

THRESHOLD_SWEEP = f"""
    WITH h AS {_numbered_runs_sql("dq_history")},
    sizes AS {_numbered_runs_sql(row_counts("dq_history"))},
    grid AS (
        SELECT 'null_drift' AS check_type, unnest([2, 3, 5, 10]) AS threshold
        UNION ALL SELECT 'row_count_anomaly', unnest([10, 20, 30, 50])
        UNION ALL SELECT 'empty_strings', unnest([10, 20, 30, 50])),
    alerts AS (
        SELECT grid.*, table_name FROM grid, h c JOIN h b {USING_COLUMN_KEY}
        WHERE check_type = 'null_drift' AND c.n = b.n + 1
            AND {is_spike("c.null_pct", "b.null_pct", "threshold")}
        UNION ALL
        SELECT grid.*, table_name FROM grid, sizes c JOIN sizes b USING (table_name)
        WHERE check_type = 'row_count_anomaly' AND c.n = b.n + 1
            AND {over(f"abs({_ROW_COUNT_DELTA})", "b.row_count", "threshold")}
        UNION ALL
        SELECT grid.*, table_name FROM grid, h c
        WHERE check_type = 'empty_strings' AND {over("empty_string_count", _NON_NULL_COUNT, "threshold")})
    SELECT check_type, threshold,
        count(table_name) AS alert_count, count(DISTINCT table_name) AS tables_alerted
    FROM grid LEFT JOIN alerts USING (check_type, threshold) GROUP BY ALL
"""

PUBLISH_HISTORY = """
    WITH runs AS (
        SELECT profiled_at, count(DISTINCT table_name) AS table_count, count(*) AS column_count,
            count(*) FILTER (null_count > 0) AS columns_with_nulls,
            CASE row_number() OVER (ORDER BY profiled_at DESC)
                WHEN 1 THEN 2 WHEN 2 THEN 3 ELSE 1 END AS written_by
        FROM dq_history GROUP BY profiled_at),
    stored AS (
        SELECT unnest(range(written_by, 4))::INT AS write_number, 'history' AS relation,
            * EXCLUDE (written_by)
        FROM runs)
    SELECT * FROM stored
    UNION ALL
    SELECT * REPLACE ('baseline' AS relation) FROM stored
    QUALIFY row_number() OVER (PARTITION BY write_number ORDER BY profiled_at DESC) = 2
"""
