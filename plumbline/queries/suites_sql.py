"""DuckDB reference queries for suite generation and validation results."""

from plumbline.queries.findings_sql import FINDINGS_LOAD
from plumbline.queries.history_sql import MONITOR_CHANGES, MONITORED_HISTORY
from plumbline.queries.sql_parts import (
    SNAPSHOT_TABLES,
    LIVE_TABLES,
    AS_OF_TIMESTAMP,
    PAYMENTS,
    USING_COLUMN_KEY,
    SNAPSHOT_TIMESTAMP,
    unpivot_tables,
    outlier_bound,
    to_basis_points,
    round_div_half_even,
    pct,
    rich_profile,
    run,
)

_ARGUMENTS = """baseline_pct, threshold_multiplier, max_pct, lower_bound, upper_bound,
    target_table, target_column"""


def _rules_sql(profile: str, baseline: str) -> str:
    return f"""(
        WITH marked AS MATERIALIZED (
            SELECT *, is_primary_key OR (is_unique AND null_count = 0) AS is_key,
                [entry.value FOR entry IN most_common_values IF entry.value IS NOT NULL] AS listed
            FROM {profile}),
        plain AS (FROM marked WHERE NOT is_key),
        found AS (
            SELECT table_name, column_name, 'unique' AS rule_kind, 1 AS place
            FROM marked WHERE is_key
            UNION ALL BY NAME
            SELECT table_name, column_name, 'not_null' AS rule_kind, 2 AS place
            FROM marked WHERE is_key OR (null_count = 0 AND row_count > 0)
            UNION ALL BY NAME
            SELECT table_name, column_name, 'null_drift' AS rule_kind, 3 AS place,
                b.null_pct AS baseline_pct, 3::DOUBLE AS threshold_multiplier
            FROM plain JOIN {baseline} b {USING_COLUMN_KEY} WHERE plain.null_pct > 0 AND b.null_pct > 0
            UNION ALL BY NAME
            SELECT table_name, column_name, 'empty_strings' AS rule_kind, 4 AS place,
                greatest(30, {round_div_half_even(to_basis_points("empty_string_pct"), 50)})::DOUBLE AS max_pct
            FROM plain WHERE empty_string_pct > 0
            UNION ALL BY NAME
            SELECT table_name, column_name, 'outliers' AS rule_kind, 5 AS place,
                {outlier_bound("p25", "p75")} AS lower_bound, {outlier_bound("p75", "p25")} AS upper_bound
            FROM plain WHERE p75 > p25 AND isfinite(p25) AND isfinite(p75)
            UNION ALL BY NAME
            SELECT table_name, column_name, 'orphans' AS rule_kind, 6 AS place,
                fk_target_table AS target_table, fk_target_column AS target_column
            FROM plain WHERE is_foreign_key AND fk_target_table <> '' AND fk_target_column <> ''
            UNION ALL BY NAME
            SELECT table_name, column_name, 'accepted_values' AS rule_kind, 7 AS place,
                listed AS accepted_values
            FROM plain
            WHERE distinct_count BETWEEN 1 AND 20 AND distinct_pct < 5 AND NOT is_unique
                AND len(listed) > 0)
        SELECT table_name, column_name, rule_kind,
            (rank() OVER (PARTITION BY table_name, column_name ORDER BY place))::INT AS rule_order,
            {_ARGUMENTS}, accepted_values
        FROM found)"""


def _rule_results_sql(rules: str, tables: dict[str, str]) -> str:
    null_rate = pct("coalesce(sum(n) FILTER (v.value IS NULL), 0)", "sum(n)")
    empty_rate = pct(
        "sum(n) FILTER (v.value = '')", "sum(n) FILTER (v.value IS NOT NULL)"
    )
    return f"""(
        WITH rules AS MATERIALIZED (FROM {rules}),
        counts AS MATERIALIZED (SELECT *, count(*) AS n FROM {unpivot_tables(tables)} GROUP BY ALL),
        targets AS (
            SELECT table_name AS target_table, column_name AS target_column, value, true AS found
            FROM counts),
        measured AS (
            SELECT rule_id,
                any_value(is_numeric) AS is_numeric, any_value(data_type) AS data_type,
                count(v.value) FILTER (n > 1) AS repeated,
                coalesce(sum(n) FILTER (v.value IS NULL), 0) AS nulls,
                coalesce(sum(n) FILTER (number < lower_bound OR number > upper_bound), 0) AS beyond,
                count(v.value) FILTER (found IS NULL) AS orphaned,
                count(*) FILTER (NOT list_contains(accepted_values, v.value)) AS unlisted,
                {null_rate}::DECIMAL(5, 2) AS null_rate, {empty_rate} AS empty_rate
            FROM rules JOIN counts v {USING_COLUMN_KEY}
            LEFT JOIN targets USING (target_table, target_column, value)
            GROUP BY rule_id),
        judged AS (
            SELECT rule_id, table_name, column_name, rule_kind,
                CASE
                    WHEN rule_kind = 'unique' THEN repeated
                    WHEN rule_kind = 'not_null' THEN nulls
                    WHEN rule_kind = 'outliers' AND is_numeric
                        AND lower_bound + upper_bound IS NOT NULL THEN beyond
                    WHEN rule_kind = 'orphans' AND has_target THEN orphaned
                    WHEN rule_kind = 'accepted_values' AND accepted_values IS NOT NULL THEN unlisted
                    WHEN rule_kind = 'null_drift' THEN (
                        null_rate > baseline_pct::DECIMAL(9, 4)
                            * coalesce(threshold_multiplier, 3)::DECIMAL(9, 4))::INT
                    WHEN rule_kind = 'empty_strings' AND data_type = 'string'
                        THEN coalesce(empty_rate > coalesce(max_pct, 30), false)::INT
                END::BIGINT AS failures
            FROM rules LEFT JOIN measured USING (rule_id)
            LEFT JOIN (
                SELECT DISTINCT target_table, target_column, true AS has_target FROM targets
            ) USING (target_table, target_column))
        SELECT *,
            CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END
                AS status
        FROM judged)"""


def _saved_profile_sql(run_rank: int) -> str:
    return run(run_rank, "dq_profiles")


def _suggested_rules_sql(rule_kind: str, *argument_cols: str) -> str:
    columns = ", ".join(["table_name", "column_name", *argument_cols])
    return f"SELECT {columns} FROM ({GENERATE_SUITE}) WHERE rule_kind = '{rule_kind}'"


GENERATE_SUITE = (
    f"SELECT * FROM {_rules_sql(_saved_profile_sql(1), _saved_profile_sql(2))}"
)
SUGGEST_RULES = f"SELECT * FROM {_rules_sql(_saved_profile_sql(1), '(FROM dq_profiles WHERE false)')}"

SUGGEST_KEYS = f"""
    SELECT table_name, column_name, unnest(['unique', 'not_null']) AS rule_kind
    FROM {_saved_profile_sql(1)} WHERE is_primary_key OR (is_unique AND null_count = 0)
"""
SUGGEST_NOT_NULL = _suggested_rules_sql("not_null")
SUGGEST_NULL_DRIFT = _suggested_rules_sql(
    "null_drift", "baseline_pct", "threshold_multiplier"
)
SUGGEST_EMPTY_STRINGS = _suggested_rules_sql("empty_strings", "max_pct")
SUGGEST_OUTLIER_BOUNDS = _suggested_rules_sql("outliers", "lower_bound", "upper_bound")
SUGGEST_FOREIGN_KEYS = _suggested_rules_sql("orphans", "target_table", "target_column")
SUGGEST_ACCEPTED_VALUES = _suggested_rules_sql("accepted_values", "accepted_values")

PROFILE_AND_GENERATE = f"""
    SELECT * EXCLUDE (rule_order) REPLACE (list_sort(accepted_values) AS accepted_values)
    FROM {_rules_sql(rich_profile(LIVE_TABLES), rich_profile(SNAPSHOT_TABLES))}
"""

_DIFF_COLUMNS = f"""table_name, column_name, rule_kind,
    ({_ARGUMENTS}, list_sort(list_distinct(accepted_values))) AS arguments"""

SUITE_DIFF = f"""
    SELECT table_name, column_name, rule_kind,
        CASE WHEN older.arguments IS NULL THEN 'added'
            WHEN newer.arguments IS NULL THEN 'removed' ELSE 'changed' END AS change_type
    FROM (SELECT {_DIFF_COLUMNS} FROM {_rules_sql(_saved_profile_sql(2), _saved_profile_sql(3))}) older
    FULL JOIN (SELECT {_DIFF_COLUMNS} FROM ({GENERATE_SUITE})) newer
        USING (table_name, column_name, rule_kind)
    WHERE older.arguments IS DISTINCT FROM newer.arguments
"""

RUN_SUITE = f"SELECT * FROM {_rule_results_sql('dq_rules', LIVE_TABLES | PAYMENTS)}"

SUITE_FAILURES = f"""
    WITH failing AS MATERIALIZED (
        FROM dq_rules WHERE rule_id IN (SELECT rule_id FROM ({RUN_SUITE}) WHERE status = 'fail')),
    everything AS MATERIALIZED {unpivot_tables(LIVE_TABLES | PAYMENTS, keep="id")},
    checked AS MATERIALIZED (FROM failing JOIN everything {USING_COLUMN_KEY}),
    found AS (
        SELECT rule_id, kept AS row_id, 1::BIGINT AS n_records
        FROM checked WHERE rule_kind = 'not_null' AND value IS NULL
        UNION ALL BY NAME
        SELECT rule_id, kept AS row_id, 1 AS n_records, number AS outlier_value,
            if(number < lower_bound, 'below_lower_bound', 'above_upper_bound') AS violation_type
        FROM checked WHERE rule_kind = 'outliers' AND number NOT BETWEEN lower_bound AND upper_bound
        UNION ALL BY NAME
        SELECT rule_id, c.value AS failing_value, count(*) AS n_records
        FROM checked c ANTI JOIN everything t
            ON (t.table_name, t.column_name, t.value) = (target_table, target_column, c.value)
        WHERE c.value IS NOT NULL
        GROUP BY rule_id, rule_kind, accepted_values, c.value
        HAVING CASE rule_kind WHEN 'unique' THEN count(*) > 1 WHEN 'orphans' THEN true
            WHEN 'accepted_values' THEN NOT list_contains(accepted_values, c.value) END
        UNION ALL BY NAME
        SELECT rule_id, count(*) - count(value) AS n_records,
            {pct("n_records", "count(*)")} AS observed_pct,
            min(baseline_pct * coalesce(threshold_multiplier, 3)) AS limit_pct
        FROM checked WHERE rule_kind = 'null_drift' GROUP BY rule_id
        UNION ALL BY NAME
        SELECT rule_id, count(*) FILTER (value = '') AS n_records,
            {pct("n_records", "count(value)")} AS observed_pct,
            min(coalesce(max_pct, 30)) AS limit_pct
        FROM checked WHERE rule_kind = 'empty_strings' GROUP BY rule_id)
    SELECT rule_id, table_name, column_name, rule_kind, row_id, failing_value, outlier_value,
        violation_type, n_records, observed_pct, limit_pct
    FROM found JOIN failing USING (rule_id)
"""

SUGGEST_AND_VALIDATE = f"""
    WITH trusted AS MATERIALIZED {rich_profile(SNAPSHOT_TABLES)},
    derived AS (SELECT *, row_number() OVER () AS rule_id FROM {_rules_sql("trusted", "trusted")})
    SELECT * EXCLUDE (rule_id) FROM {_rule_results_sql("derived", LIVE_TABLES)}
"""

QUARANTINE_ORDERS = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM shop_orders),
    checked AS (
        SELECT *, count(*) OVER (PARTITION BY column_name, value) AS holders
        FROM {unpivot_tables({"shop_orders": "numbered"}, keep="line")}),
    targets AS MATERIALIZED (
        SELECT DISTINCT table_name AS target_table, column_name AS target_column, value,
            true AS found
        FROM {unpivot_tables(LIVE_TABLES)}),
    broken AS (
        SELECT kept AS line, list_sort(list(DISTINCT column_name || ':' || rule_kind)) AS reasons
        FROM checked JOIN dq_rules {USING_COLUMN_KEY}
        LEFT JOIN targets USING (target_table, target_column, value)
        LEFT JOIN (
            SELECT DISTINCT target_table, target_column, true AS has_target FROM targets
        ) USING (target_table, target_column)
        WHERE CASE
            WHEN value IS NULL THEN rule_kind = 'not_null'
            WHEN rule_kind = 'unique' THEN holders > 1
            WHEN rule_kind = 'outliers' AND lower_bound + upper_bound IS NOT NULL
                THEN number < lower_bound OR number > upper_bound
            WHEN rule_kind = 'orphans' THEN has_target AND found IS NULL
            WHEN rule_kind = 'accepted_values' THEN NOT list_contains(accepted_values, value)
        END
        GROUP BY kept)
    SELECT * EXCLUDE (line) FROM numbered JOIN broken USING (line)
"""

BUILD_AND_TEST = f"""
    WITH history AS MATERIALIZED {MONITORED_HISTORY},
    steps AS (
        SELECT 'findings' AS step, count(*) AS row_count FROM ({FINDINGS_LOAD})
        UNION ALL SELECT 'history', count(*) FROM history
        UNION ALL SELECT 'baseline', count(*) FROM history WHERE profiled_at = {SNAPSHOT_TIMESTAMP}
        UNION ALL SELECT 'drift', count(*) FROM ({MONITOR_CHANGES}) WHERE profiled_at = {AS_OF_TIMESTAMP}
        UNION ALL SELECT 'suite', count(*) FROM ({RUN_SUITE}) WHERE status <> 'pass')
    SELECT *,
        CASE WHEN step NOT IN ('drift', 'suite') THEN 'built'
            WHEN row_count = 0 THEN 'pass' ELSE 'fail' END AS status
    FROM steps
"""
