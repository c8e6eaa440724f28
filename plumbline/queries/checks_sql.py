"""DuckDB reference queries for the checks on the shop's live tables."""

from plumbline.queries.sql_parts import (
    EMAIL_PATTERN,
    LIVE_TABLES,
    AS_OF_TIMESTAMP,
    PAYMENTS,
    USING_COLUMN_KEY,
    URL,
    UUID_PATTERN,
    unpivot_tables,
    outlier_bound,
    pct,
    percentiles,
    profile,
)

CHECK_NULL_DRIFT = f"""
    SELECT column_name, row_count AS total_rows, null_count, null_pct,
        usual::DOUBLE AS baseline_pct, (3 * usual)::DOUBLE AS threshold_pct
    FROM {profile({"shop_orders": "shop_orders"})}
    JOIN (
        VALUES ('email', 0.1), ('customer_id', 0.7), ('shipping_fee', 0.2),
            ('status', 0), ('quantity', 0)
    ) rates(column_name, usual) USING (column_name)
    WHERE null_pct::DECIMAL(5, 2) > 3 * usual
"""

CHECK_EMPTY_STRINGS = f"""
    SELECT table_name, column_name, row_count - null_count AS non_null_count,
        empty_string_count AS empty_count, empty_string_pct AS empty_pct
    FROM {profile(LIVE_TABLES)} WHERE empty_string_pct > 30
"""

CHECK_OUTLIERS = """
    SELECT amount AS outlier_value,
        if(amount < -110, 'below_lower_bound', 'above_upper_bound') AS violation_type
    FROM shop_orders WHERE amount NOT BETWEEN -110 AND 210
"""

CHECK_ORPHANS = """
    SELECT customer_id AS orphaned_value, count(*) AS orphaned_count
    FROM shop_orders ANTI JOIN shop_customers c ON customer_id = c.id
    WHERE customer_id IS NOT NULL GROUP BY ALL
"""

CHECK_UNIQUE = """
    SELECT id AS unique_field, count(*) AS n_records
    FROM shop_orders GROUP BY id HAVING count(id) > 1
"""

CHECK_NOT_NULL = "SELECT * FROM shop_orders WHERE customer_id IS NULL"

CHECK_ACCEPTED_VALUES = """
    SELECT signup_source AS value_field, count(*) AS n_records FROM shop_customers
    WHERE signup_source NOT IN ('web', 'mobile', 'referral', 'organic') GROUP BY ALL
"""

DETECT_PATTERNS = f"""
    WITH tested AS (
        SELECT table_name, column_name, count(*) AS tested_count,
            count(*) FILTER (regexp_full_match(value, '{EMAIL_PATTERN}')) AS email,
            count(*) FILTER (regexp_full_match(value, '{UUID_PATTERN}')) AS uuid,
            count(*) FILTER (regexp_full_match(value, '{URL}')) AS url
        FROM {unpivot_tables(LIVE_TABLES | PAYMENTS)} WHERE data_type = 'string' AND value <> '' GROUP BY ALL)
    SELECT table_name, column_name, pattern, tested_count, match_count,
        tested_count - match_count AS violation_count,
        {pct("match_count", "tested_count")} AS match_pct
    FROM tested UNPIVOT (match_count FOR pattern IN (email, uuid, url)) WHERE match_pct >= 90
"""

CHECK_PATTERN = f"""
    SELECT email AS value_field, count(*) AS n_records FROM shop_orders
    WHERE email <> '' AND NOT regexp_full_match(email, '{EMAIL_PATTERN}') GROUP BY ALL
"""

DATA_FRESHNESS = f"""
    SELECT table_name, column_name, max(try_cast(value AS TIMESTAMP)) AS newest_value,
        date_diff('hour', date_trunc('hour', newest_value), {AS_OF_TIMESTAMP}) AS hours_since
    FROM {unpivot_tables(LIVE_TABLES | PAYMENTS | {"staging_traits": "staging_traits"})}
    WHERE data_type IN ('date', 'timestamp_ntz')
    GROUP BY table_name, column_name HAVING hours_since > 48
"""


def outlier_scan_sql(tables: dict[str, str]) -> str:
    return f"""(
        WITH bounds AS (
            SELECT table_name, column_name, value_count, p25, p75,
                {outlier_bound("p25", "p75")} AS lower_bound, {outlier_bound("p75", "p25")} AS upper_bound
            FROM {percentiles(tables)} WHERE p75 > p25 AND isfinite(p25 + p75))
        SELECT bounds.*,
            count(*) FILTER (number < lower_bound) AS below_count,
            count(*) FILTER (number > upper_bound) AS above_count
        FROM bounds JOIN {unpivot_tables(tables)} {USING_COLUMN_KEY} GROUP BY ALL)"""


OUTLIER_SCAN = f"SELECT * FROM {outlier_scan_sql(LIVE_TABLES)}"
