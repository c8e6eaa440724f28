"""DuckDB SQL for the learned checks that have exact, deterministic results."""

from plumbline.queries.sql_parts import (
    SNAPSHOT_TABLES,
    LIVE_TABLES,
    USING_COLUMN_KEY,
    unpivot_tables,
    to_basis_points,
    row_counts,
)

VOLUME_FORECAST = f"""
    WITH points AS (
        SELECT table_name, row_count AS y,
            date_diff('microsecond', max(profiled_at) OVER (), profiled_at) / 86400e6 AS x
        FROM {row_counts("dq_history")}),
    lines AS (
        SELECT table_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS expected_count
        FROM points WHERE x < 0 GROUP BY ALL HAVING count(*) >= 5)
    SELECT table_name, max(y) FILTER (x = 0) AS actual_count, expected_count,
        greatest(
            3 * sqrt(sum(pow(y - expected_count - slope * x, 2)) FILTER (x < 0) / (count(*) - 3)),
            abs(expected_count) / 100, 1) AS allowed_error,
        abs(actual_count - expected_count) > allowed_error AS is_anomaly
    FROM points JOIN lines USING (table_name)
    GROUP BY table_name, expected_count HAVING actual_count IS NOT NULL
"""

LEARNED_NULL_LIMITS = f"""
    WITH rates AS (
        SELECT table_name, column_name, {to_basis_points("null_pct")} AS rate,
            profiled_at = max(profiled_at) OVER () AS is_newest
        FROM dq_history),
    learned AS (
        SELECT table_name, column_name, count(rate) AS training_runs, median(rate) AS usual,
            greatest(2.5 * quantile_cont(rate, 0.75) - 1.5 * quantile_cont(rate, 0.25), 100) AS top
        FROM rates WHERE NOT is_newest GROUP BY ALL HAVING training_runs >= 5)
    SELECT table_name, column_name, training_runs, usual / 100 AS usual_pct, top / 100 AS limit_pct,
        rate / 100 AS current_null_pct, rate > top AS is_anomaly
    FROM learned JOIN rates {USING_COLUMN_KEY} WHERE is_newest AND rate IS NOT NULL
"""


def _value_shapes_sql(tables: dict[str, str]) -> str:
    return f"""(
        SELECT table_name, column_name,
            regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[a-zA-Z]+', 'a', 'g')
                AS shape,
            count(*) AS n_records, min(value) AS example
        FROM {unpivot_tables(tables)} WHERE data_type = 'string' AND value <> '' GROUP BY ALL)"""


LEARNED_VALUE_SHAPES = f"""
    WITH usual AS (
        SELECT *, sum(n_records) OVER (PARTITION BY table_name, column_name) AS total
        FROM {_value_shapes_sql(SNAPSHOT_TABLES)} QUALIFY n_records * 100 >= total),
    patterned AS (
        SELECT table_name, column_name FROM usual
        GROUP BY table_name, column_name, total HAVING sum(n_records) * 100 >= total * 90)
    SELECT * FROM {_value_shapes_sql(LIVE_TABLES)}
    SEMI JOIN patterned {USING_COLUMN_KEY} ANTI JOIN usual USING (table_name, column_name, shape)
"""

MULTIVARIATE_OUTLIERS = """
    WITH model AS (
        SELECT avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
            var_samp(x) AS xx, var_samp(y) AS yy, var_samp(z) AS zz,
            covar_samp(x, y) AS xy, covar_samp(x, z) AS xz, covar_samp(y, z) AS yz
        FROM (SELECT amount::DOUBLE, quantity::DOUBLE, shipping_fee::DOUBLE FROM prev_orders)
            complete(x, y, z)
        WHERE x + y + z IS NOT NULL HAVING count(*) >= 4),
    centred AS (
        SELECT *, amount - mx AS x, quantity - my AS y, shipping_fee - mz AS z
        FROM shop_orders, model)
    SELECT id, amount, quantity, shipping_fee,
        (x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
            + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
            + 2 * y * z * (xy * xz - xx * yz))
        / nullif(xx * yy * zz + 2 * xy * xz * yz - xx * yz * yz - yy * xz * xz - zz * xy * xy, 0)
            AS score
    FROM centred WHERE score > 16.27
"""
