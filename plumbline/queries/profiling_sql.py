"""DuckDB SQL for profiling the shop's tables."""

from plumbline.queries import sql_parts as sql
from plumbline.queries.sql_parts import (
    LIVE_TABLES,
    AS_OF_TIMESTAMP,
    PAYMENTS,
    STATISTICS,
    SNAPSHOT_TIMESTAMP,
)


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _profile_sql(tables: dict[str, str], columns: str = STATISTICS) -> str:
    return f"SELECT table_name, column_name, {columns} FROM {sql.profile(tables)}"


_STATISTICS_WITH_TIMESTAMP = f"{STATISTICS}, {AS_OF_TIMESTAMP} AS profiled_at"
_MART_TABLES = _identity_mapping(
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem"
)

PROFILE_RUN = _profile_sql(
    LIVE_TABLES | PAYMENTS | _identity_mapping("staging_traits"),
    _STATISTICS_WITH_TIMESTAMP,
)
PROFILE_RESUME = _profile_sql(_MART_TABLES, _STATISTICS_WITH_TIMESTAMP)
PROFILE_TABLE = _profile_sql(PAYMENTS, _STATISTICS_WITH_TIMESTAMP)
PROFILE_EXCLUDING = _profile_sql(LIVE_TABLES)
PROFILE_WIDE_TABLE = _profile_sql(_identity_mapping("staging_traits"))

PROFILE_SCHEMA = _profile_sql(
    _identity_mapping("prev_orders", "prev_customers"),
    f"{STATISTICS}, {SNAPSHOT_TIMESTAMP} AS profiled_at",
)

PROFILE_SCHEMAS = _profile_sql(
    {
        "shop.orders": "shop_orders",
        "archive.orders": "prev_orders",
        "mart.orders": "orders",
        "content.documents": "documents",
        "content.embeddings": "embeddings",
    }
)

PROFILE_ROW_COUNT = _profile_sql(LIVE_TABLES | PAYMENTS, "row_count")
PROFILE_NULLS = _profile_sql(LIVE_TABLES | PAYMENTS, "null_count, null_pct")
PROFILE_DISTINCT = _profile_sql(LIVE_TABLES | PAYMENTS, "distinct_count")
PROFILE_NUMERIC_RANGE = _profile_sql(LIVE_TABLES | PAYMENTS, "min_value, max_value")
PROFILE_EMPTY_STRINGS = _profile_sql(LIVE_TABLES | PAYMENTS, "empty_string_count")
PROFILE_EMPTY_RATE = _profile_sql(LIVE_TABLES | PAYMENTS, "empty_string_pct")

PROFILE_UNIQUENESS = _profile_sql(
    LIVE_TABLES | _identity_mapping("prev_customers"),
    "row_count - null_count AS non_null_count, distinct_count, distinct_pct, is_unique",
)

PROFILE_PERCENTILES = f"SELECT * FROM {sql.percentiles(_identity_mapping('shop_orders', 'shop_payments'))}"
PROFILE_TOP_VALUES = f"SELECT * EXCLUDE (table_name) FROM {sql.top_values(_identity_mapping('shop_orders'))}"
PROFILE_RICH = f"SELECT * FROM {sql.rich_profile(LIVE_TABLES)}"

PROFILE_NESTED_FIELDS = """
    WITH leaves AS (
        SELECT 'card.brand' AS path, card.brand AS value FROM shop_payments WHERE card IS NOT NULL
        UNION ALL
        SELECT 'card.exp_year', card.exp_year::VARCHAR FROM shop_payments WHERE card IS NOT NULL
        UNION ALL
        SELECT 'tags[]', unnest(tags) FROM shop_payments
        UNION ALL
        SELECT 'attrs.' || unnest(map_keys(attrs)), unnest(map_values(attrs)) FROM shop_payments)
    SELECT path,
        count(leaves.path) AS value_count,
        count(leaves.path) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        count(*) FILTER (value = '') AS empty_string_count
    FROM leaves
    FULL JOIN (VALUES ('card.brand'), ('card.exp_year'), ('tags[]')) declared(path) USING (path)
    GROUP BY ALL
"""
