"""DuckDB SQL fragments that the ``_sql`` modules use to define the queries' expected results.

The approach differs from the library's: values are compared as strings, and rates and bounds are
computed with integer arithmetic.
"""

TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
UUID_PATTERN = "-".join(f"[0-9a-fA-F]{{{width}}}" for width in (8, 4, 4, 4, 12))
URL = r"https?://[^ \t\n\x0B\f\r]+"

AS_OF_TIMESTAMP = "TIMESTAMP '2025-04-01 00:00:00'"
SNAPSHOT_TIMESTAMP = "TIMESTAMP '2025-03-10 00:00:00'"

LIVE_TABLES = {"shop_orders": "shop_orders", "shop_customers": "shop_customers"}
SNAPSHOT_TABLES = {"shop_orders": "prev_orders", "shop_customers": "prev_customers"}
PAYMENTS = {"shop_payments": """(
        SELECT * REPLACE (map_from_entries(list_sort(map_entries(attrs))) AS attrs)
        FROM shop_payments)"""}

STATISTICS = """data_type, row_count, null_count, null_pct, distinct_count,
    min_value, max_value, empty_string_count"""
USING_COLUMN_KEY = "USING (table_name, column_name)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return SQL for integer division, rounding half away from zero."""
    adjusted_numerator = f"2 * abs(({numerator})::HUGEINT) + ({denominator})"
    return f"(sign({numerator}) * (({adjusted_numerator}) // (2 * nullif({denominator}, 0))))"


def round_div_half_even(numerator: str, denominator: int) -> str:
    """Return SQL for integer division, rounding half to even."""
    half_up = rounded_quotient(numerator, str(denominator))
    is_tie = f"2 * (abs({numerator}) % {denominator}) = {denominator}"
    return f"({half_up} - CASE WHEN {is_tie} THEN {half_up} % 2 ELSE 0 END)"


def pct(count: str, total: str, scale: int = 2) -> str:
    return f"({rounded_quotient(f'({count})::HUGEINT * {10 ** (scale + 2)}', total)} / {10**scale})"


def to_basis_points(percentage: str) -> str:
    return f"round({percentage} * 100)::BIGINT"


def is_spike(current: str, baseline: str, multiplier: str = "3") -> str:
    current_bps = to_basis_points(current)
    baseline_bps = to_basis_points(baseline)
    return f"({baseline_bps} > 0 AND {current_bps} > 100 AND {current_bps} > {multiplier} * {baseline_bps})"


def growth_ratio(current: str, baseline: str) -> str:
    return f"({rounded_quotient(f'10 * {to_basis_points(current)}', to_basis_points(baseline))} / 10)"


def over(count: str, total: str, threshold_pct: str = "30") -> str:
    return f"(({total}) > 0 AND ({count})::HUGEINT * 100 > ({total})::HUGEINT * {threshold_pct})"


def unpivot_tables(tables: dict[str, str], keep: str | None = None) -> str:
    """Return SQL that unpivots tables to one row per cell, with its Spark type and string value."""
    unpivoted = " UNION ALL ".join(
        f"""
        SELECT '{name}' AS table_name, kept, column_name, cell.kind, cell.value
        FROM (
            SELECT {keep or "NULL"} AS kept,
                {{'kind': lower(typeof(COLUMNS(*))), 'value': COLUMNS(*)::VARCHAR}} AS "\\0"
            FROM {source}
        ) UNPIVOT (cell FOR column_name IN (* EXCLUDE (kept)))"""
        for name, source in tables.items()
    )
    return f"""(
        SELECT table_name, kept, column_name, value,
            CASE kind
                WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'blob' THEN 'binary'
                WHEN 'timestamp' THEN 'timestamp_ntz'
                WHEN 'varchar[]' THEN 'array<string>' WHEN 'float[]' THEN 'array<float>'
                WHEN 'map(varchar, varchar)' THEN 'map<string,string>'
                WHEN 'struct(brand varchar, exp_year integer)'
                    THEN 'struct<brand:string,exp_year:int>'
                ELSE kind
            END AS data_type,
            regexp_full_match(kind, '(small|big)int|integer|double|decimal.*') AS is_numeric,
            CASE WHEN is_numeric THEN try_cast(value AS DOUBLE) END AS number
        FROM ({unpivoted}))"""


def profile(tables: dict[str, str], keep: str | None = None) -> str:
    return f"""(
        SELECT table_name, kept, column_name, data_type,
            count(*) AS row_count,
            count(*) - count(value) AS null_count,
            {pct("null_count", "row_count")} AS null_pct,
            count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE value END) AS distinct_count,
            min(number) AS min_value,
            max(number) AS max_value,
            count(*) FILTER (data_type = 'string' AND value = '') AS empty_string_count,
            {pct("distinct_count", "row_count")} AS distinct_pct,
            {pct("empty_string_count", "row_count - null_count")} AS empty_string_pct,
            distinct_count > 0 AND distinct_count = row_count - null_count AS is_unique
        FROM {unpivot_tables(tables, keep)}
        GROUP BY table_name, kept, column_name, data_type)"""


def percentiles(tables: dict[str, str]) -> str:
    quantile_exprs = ", ".join(
        f"quantile_cont(number, 0.{p}) AS p{p}" for p in (25, 50, 75, 95)
    )
    return f"""(
        SELECT table_name, column_name, count(number) AS value_count, {quantile_exprs}
        FROM {unpivot_tables(tables)} WHERE is_numeric GROUP BY ALL)"""


def top_values(tables: dict[str, str]) -> str:
    return f"""(
        SELECT table_name, column_name,
            (row_number() OVER (
                PARTITION BY table_name, column_name ORDER BY count(*) DESC, value
            ))::INT AS value_rank,
            value, count(*) AS value_count
        FROM {unpivot_tables(tables)} WHERE value IS NOT NULL
        GROUP BY table_name, column_name, value QUALIFY value_rank <= 20)"""


FOREIGN_KEYS = """(
    SELECT * FROM (
        SELECT table_name, table_schema, table_type, unnest(foreign_keys, recursive := true)
        FROM dq_catalog)
    WHERE column_name <> '' AND target_table <> '' AND target_column <> '')"""


def rich_profile(tables: dict[str, str]) -> str:
    """Return SQL for the rich profile, with keys looked up in the catalog by source table name."""
    source_name_cases = " ".join(
        f"WHEN '{name}' THEN '{source}'" for name, source in tables.items()
    )
    return f"""(
        SELECT p.* EXCLUDE (kept), p25, p50, p75, p95,
            coalesce(common.entries, []) AS most_common_values,
            coalesce(c.primary_key = p.column_name, false) AS is_primary_key,
            f.target_table IS NOT NULL AS is_foreign_key,
            replace(f.target_table, 'prev_', 'shop_') AS fk_target_table,
            f.target_column AS fk_target_column
        FROM {profile(tables)} p
        LEFT JOIN {percentiles(tables)} {USING_COLUMN_KEY}
        LEFT JOIN (
            SELECT table_name, column_name,
                list({{'value': value, 'count': value_count}} ORDER BY value_rank) AS entries
            FROM {top_values(tables)} GROUP BY ALL) common {USING_COLUMN_KEY}
        LEFT JOIN dq_catalog c ON c.table_name = CASE p.table_name {source_name_cases} END
        LEFT JOIN {FOREIGN_KEYS} f
            ON f.table_name = c.table_name AND f.column_name = p.column_name)"""


def outlier_bound(near_quartile: str, far_quartile: str) -> str:
    """Return SQL for the 1.5 * IQR bound beyond ``near_quartile``, rounded half-even to 2 decimals."""
    near_scaled, far_scaled = (
        f"({q}::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for q in (near_quartile, far_quartile)
    )
    return f"({round_div_half_even(f'5 * {near_scaled} - 3 * {far_scaled}', 20_000)} / 100)"


def run(run_rank: int, history: str = "dq_history") -> str:
    """Return SQL for the rows of the nth most recent run, where ``run_rank`` 1 is the latest."""
    return f"(FROM {history} QUALIFY dense_rank() OVER (ORDER BY profiled_at DESC) = {run_rank})"


def row_counts(history: str) -> str:
    return f"""(
        SELECT table_name, profiled_at, first(row_count ORDER BY column_name) AS row_count,
            count(*) AS column_count
        FROM {history} GROUP BY table_name, profiled_at)"""


def two_run_history(
    snapshot_tables: dict[str, str], live_tables: dict[str, str]
) -> str:
    """Return SQL for the history produced by profiling the snapshot and then the live tables."""
    return f"""(
        SELECT *, {SNAPSHOT_TIMESTAMP} AS profiled_at FROM {profile(snapshot_tables)}
        UNION ALL SELECT *, {AS_OF_TIMESTAMP} FROM {profile(live_tables)})"""


RAW_FINDINGS = """(SELECT nullif(COLUMNS(*), '') AS "\\0" FROM dq_findings_raw)"""

TYPED_FINDINGS = f"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(detected_at, '{TIMESTAMP_PATTERN}')
            THEN make_timestamp(epoch_us(try_cast(detected_at AS TIMESTAMPTZ)))
        END AS detected_at),
        lines.detected_at AS written_time
    FROM {RAW_FINDINGS} lines)"""

DATED_FINDINGS = f"""(
    SELECT * EXCLUDE (written_time) FROM {TYPED_FINDINGS} WHERE detected_at IS NOT NULL)"""
