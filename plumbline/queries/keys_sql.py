"""DuckDB SQL for key validation, foreign key discovery and reference chain traversal."""

from plumbline.queries.sql_parts import (
    DATED_FINDINGS,
    FOREIGN_KEYS,
    LIVE_TABLES,
    PAYMENTS,
    USING_COLUMN_KEY,
    unpivot_tables,
    pct,
    run,
)

_KEY_COLUMN_SUBQUERIES = {
    name: f"(SELECT COLUMNS('id$|key$|^referred_by$') FROM {name})"
    for name in (*LIVE_TABLES, *PAYMENTS, "staging_traits")
    + ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")
}

CHECK_DECLARED_KEYS = f"""
    WITH counts AS MATERIALIZED (
        SELECT table_name, column_name, value, count(*) AS n FROM {unpivot_tables(_KEY_COLUMN_SUBQUERIES)} GROUP BY ALL),
    declared AS (
        SELECT *, 'foreign' AS key_kind FROM {FOREIGN_KEYS}
        UNION ALL BY NAME
        SELECT *, primary_key AS column_name, 'primary' AS key_kind FROM dq_catalog),
    judged AS (
        SELECT d.table_name, d.column_name, key_kind, v.value, v.n,
            v.value IS NOT NULL AND if(key_kind = 'primary', v.n > 1, t.n IS NULL) AS is_bad
        FROM declared d JOIN counts v {USING_COLUMN_KEY}
        LEFT JOIN counts t
            ON t.table_name = target_table AND t.column_name = target_column AND t.value = v.value
        WHERE table_schema IN ('shop', 'mart') AND table_type = 'BASE TABLE')
    SELECT table_name, column_name, key_kind, sum(n)::BIGINT AS row_count,
        sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
        count(*) FILTER (is_bad) AS bad_values, sum(if(is_bad, n, 0))::BIGINT AS bad_rows,
        bad_values = 0 AND (key_kind = 'foreign' OR null_rows = 0) AS holds
    FROM judged GROUP BY table_name, column_name, key_kind
"""

DISCOVER_FOREIGN_KEYS = f"""
    WITH held AS MATERIALIZED (
        SELECT table_name, column_name, value,
            count(*) OVER same AS distinct_count, sum(count(*)) OVER same AS filled
        FROM {unpivot_tables(LIVE_TABLES | PAYMENTS)}
        WHERE data_type IN ('smallint', 'int', 'bigint') AND value IS NOT NULL
        GROUP BY table_name, column_name, value
        WINDOW same AS (PARTITION BY table_name, column_name))
    SELECT s.table_name, s.column_name,
        t.table_name AS target_table, t.column_name AS target_column,
        s.distinct_count, count(*) AS contained_count,
        {pct("contained_count", "s.distinct_count")} AS contained_pct
    FROM held s JOIN held t USING (value)
    WHERE (s.table_name, s.column_name) <> (t.table_name, t.column_name)
        AND s.distinct_count > 20 AND t.distinct_count * 100 >= t.filled * 95
    GROUP BY 1, 2, 3, 4, 5 HAVING contained_count * 100 >= s.distinct_count * 95
"""

REFERENCE_CHAINS = """
    WITH RECURSIVE parents AS (
        SELECT id, min(referred_by) AS parent FROM shop_customers WHERE id IS NOT NULL GROUP BY id),
    reached(id, node) AS (
        SELECT id, parent FROM parents WHERE parent IS NOT NULL
        UNION
        SELECT r.id, p.parent FROM reached r JOIN parents p ON p.id = r.node
        WHERE p.parent IS NOT NULL),
    walked AS (
        SELECT s.id, count(r.node) AS links,
            min(r.node) FILTER (r.node IN (SELECT id FROM reached WHERE id = node)) AS on_loop,
            min(r.node) FILTER (p.id IS NULL) AS missing,
            min(p.id) FILTER (p.parent IS NULL) AS root
        FROM parents s LEFT JOIN reached r USING (id) LEFT JOIN parents p ON p.id = r.node
        GROUP BY s.id)
    SELECT id,
        CASE WHEN on_loop IS NOT NULL THEN 'loop' WHEN missing IS NOT NULL THEN 'orphaned'
            ELSE 'rooted' END AS outcome,
        coalesce(on_loop, missing, root, id) AS end_id,
        if(on_loop IS NULL, links, NULL)::INT AS depth
    FROM walked
"""

FINDING_IMPACT = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT table_name, fk_target_table AS target FROM {run(1, "dq_profiles")}
        WHERE is_foreign_key AND fk_target_table <> ''),
    newest AS (FROM {DATED_FINDINGS} QUALIFY detected_at = max(detected_at) OVER ()),
    reached(table_name, distance, source_table) USING KEY (table_name) AS (
        SELECT DISTINCT table_name, 0, table_name FROM newest
        WHERE severity = 'HIGH' AND category = 'schema_change' AND table_name IS NOT NULL
        UNION ALL
        SELECT l.table_name, min(r.distance) + 1, min(r.source_table)
        FROM reached r JOIN links l ON l.target = r.table_name
        WHERE l.table_name NOT IN (SELECT table_name FROM recurring.reached)
        GROUP BY l.table_name)
    SELECT * FROM reached
"""
