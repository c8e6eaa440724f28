"""DuckDB reference queries for changes between daily loads and between snapshots."""

from plumbline.queries.sql_parts import (
    SNAPSHOT_TABLES,
    LIVE_TABLES,
    USING_COLUMN_KEY,
    unpivot_tables,
    over,
    pct,
    profile,
    is_spike,
)

PROFILE_DAILY_LOADS = f"""
    SELECT kept AS load_day, column_name, row_count, null_count, null_pct, distinct_count,
        min_value, max_value, empty_string_count
    FROM {profile({"shop_orders": "shop_orders"}, keep="loaded_at::DATE")}
"""

GATE_DAILY_LOADS = f"""
    WITH days AS MATERIALIZED ({PROFILE_DAILY_LOADS}),
    found AS (
        SELECT c.load_day, c.row_count, unnest([
            if({over("abs(c.row_count - b.row_count)", "b.row_count")}, 'row_count', NULL),
            if({is_spike("c.null_pct", "b.null_pct")}, 'null_drift:' || c.column_name, NULL),
            if(c.column_name IN ('status', 'email')
                    AND {over("c.empty_string_count", "c.row_count - c.null_count")},
                'empty_strings:' || c.column_name, NULL)
        ]) AS reason
        FROM days c
        ASOF LEFT JOIN days b ON c.column_name = b.column_name AND c.load_day > b.load_day)
    SELECT load_day, row_count, list_sort(list_distinct(list(reason))) AS reasons,
        count(reason) = 0 AS published
    FROM found GROUP BY load_day, row_count
"""

NULL_DRIFT_BY_SEGMENT = f"""
    WITH b AS {profile({"shop_orders": "prev_orders"}, keep="channel")},
    c AS {profile({"shop_orders": "shop_orders"}, keep="channel")}
    SELECT coalesce(b.kept, c.kept) AS channel,
        coalesce(b.column_name, c.column_name) AS column_name,
        coalesce(b.row_count, 0) AS baseline_rows, coalesce(c.row_count, 0) AS current_rows,
        b.null_pct AS baseline_null_pct, c.null_pct AS current_null_pct,
        coalesce(c.null_count, 0) - coalesce(b.null_count, 0) AS added_nulls,
        coalesce({is_spike("c.null_pct", "b.null_pct")}, false) AS drifted
    FROM b FULL JOIN c ON b.kept IS NOT DISTINCT FROM c.kept AND b.column_name = c.column_name
    WHERE coalesce(b.column_name, c.column_name) NOT IN ('channel', 'till_code', 'gift_message')
"""


def _text_counts_sql(tables: dict[str, str]) -> str:
    return f"""(
        SELECT table_name, column_name, value, count(value) AS n
        FROM {unpivot_tables(tables)} WHERE data_type = 'string' GROUP BY ALL)"""


VALUE_DRIFT = f"""
    WITH b AS {_text_counts_sql(SNAPSHOT_TABLES)}, c AS {_text_counts_sql(LIVE_TABLES)},
    before AS (
        SELECT table_name, column_name, sum(n) AS total FROM b
        GROUP BY ALL HAVING count(value) BETWEEN 1 AND 20),
    today AS (SELECT table_name, column_name, sum(n) AS total FROM c GROUP BY ALL)
    SELECT table_name, column_name, value,
        coalesce(b.n, 0) AS baseline_count, coalesce(c.n, 0) AS current_count,
        {pct("baseline_count", "before.total")} AS baseline_pct,
        {pct("current_count", "today.total")} AS current_pct,
        CASE WHEN b.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'vanished' ELSE 'kept' END
            AS change_type
    FROM b FULL JOIN c USING (table_name, column_name, value)
    JOIN before {USING_COLUMN_KEY} JOIN today {USING_COLUMN_KEY}
    WHERE value IS NOT NULL
"""


def _row_change_breakdown_sql(current: str, baseline: str) -> str:
    def delta_sql(agg_expr: str) -> str:
        return (
            f"(SELECT {agg_expr} FROM {current}) - (SELECT {agg_expr} FROM {baseline})"
        )

    current_ids, baseline_ids = (
        f"SELECT id FROM {table} WHERE id IS NOT NULL" for table in (current, baseline)
    )
    return f"""
        SELECT '{current}' AS table_name,
            (SELECT count(*) FROM {baseline}) AS baseline_rows,
            (SELECT count(*) FROM {current}) AS current_rows,
            (SELECT count(*) FROM ({current_ids} EXCEPT {baseline_ids})) AS ids_added,
            (SELECT count(*) FROM ({baseline_ids} EXCEPT {current_ids})) AS ids_removed,
            (SELECT count(*) FROM ({current_ids} INTERSECT {baseline_ids})) AS ids_kept,
            {delta_sql("count(id) - count(DISTINCT id)")} AS surplus_change,
            {delta_sql("count(*) - count(id)")} AS null_id_change"""


ROW_CHANGE_BREAKDOWN = " UNION ALL ".join(
    _row_change_breakdown_sql(*pair) for pair in SNAPSHOT_TABLES.items()
)


def _rows_by_id_sql(tables: dict[str, str]) -> str:
    deduplicated_tables = {
        name: f"(SELECT DISTINCT * FROM {source})" for name, source in tables.items()
    }
    return f"""(
        SELECT table_name, column_name, kept AS id, count(*) AS n, any_value(value) AS value
        FROM {unpivot_tables(deduplicated_tables, keep="id")} WHERE column_name <> 'id' GROUP BY ALL)"""


CELL_CHANGES = f"""
    SELECT table_name, column_name,
        count(*) FILTER (single) AS compared_ids,
        count(*) FILTER (NOT single) AS ambiguous_ids,
        count(*) FILTER (single AND was IS NOT DISTINCT FROM now) AS unchanged,
        count(was) FILTER (single AND now IS NULL) AS became_null,
        count(now) FILTER (single AND was IS NULL) AS became_filled,
        count(*) FILTER (single AND was <> now) AS rewritten
    FROM (
        SELECT table_name, column_name, b.n + c.n = 2 AS single, b.value AS was, c.value AS now
        FROM {_rows_by_id_sql(SNAPSHOT_TABLES)} b
        JOIN {_rows_by_id_sql(LIVE_TABLES)} c USING (table_name, column_name, id))
    GROUP BY table_name, column_name
"""

DISTRIBUTION_DRIFT = f"""
    WITH sides AS (
        SELECT *, 0 AS side FROM {unpivot_tables(SNAPSHOT_TABLES)} WHERE is_numeric
        UNION ALL SELECT *, 1 FROM {unpivot_tables(LIVE_TABLES)} WHERE is_numeric),
    gaps AS (
        SELECT table_name, column_name, number AS at_value,
            count(*) FILTER (side = 0) OVER whole AS baseline_count,
            count(*) FILTER (side = 1) OVER whole AS current_count,
            count(*) FILTER (side = 0) OVER so_far * current_count
                - count(*) FILTER (side = 1) OVER so_far * baseline_count AS gap
        FROM sides WHERE number IS NOT NULL
        WINDOW whole AS (PARTITION BY table_name, column_name),
            so_far AS (PARTITION BY table_name, column_name ORDER BY number))
    SELECT DISTINCT ON (table_name, column_name) table_name, column_name,
        baseline_count, current_count, abs(gap) / (baseline_count * current_count) AS max_gap,
        at_value, CASE sign(gap) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'none' END AS direction
    FROM gaps WHERE baseline_count * current_count > 0 ORDER BY abs(gap) DESC, at_value
"""
