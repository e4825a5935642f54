"""DuckDB SQL equivalents of the queries in :mod:`domewatch.plans.integers`."""

SUM_OF_SQUARES = """
WITH ranges AS (
    SELECT 'default' AS range_name, 1000000::BIGINT AS stop
    UNION ALL
    SELECT 'scaled', 100 * count(*) FROM integer_values
)
SELECT range_name, stop,
    CASE WHEN stop > 0 THEN (stop::HUGEINT - 1) * stop * (2 * stop - 1) // 6 END::DECIMAL(38, 0)
        AS total
FROM ranges
"""

MAP_SQUARE = (
    "SELECT value_id, x, (x::HUGEINT * x)::DECIMAL(38, 0) AS square FROM integer_values"
)

REDUCE_SUM = """
SELECT count(*) AS n_rows, count(x) AS n_values, sum(x)::DECIMAL(38, 0) AS total
FROM integer_values
"""

SERIES_MOMENTS = """
SELECT series_id, count(x) AS n_values, sum(x)::DECIMAL(38, 0) AS total,
    TRY_CAST(sum(x::HUGEINT * x) AS DECIMAL(38, 0)) AS sum_squares,
    var_pop(above_least::DOUBLE) AS variance
FROM (
    SELECT *, x::HUGEINT - min(x) OVER (PARTITION BY series_id) AS above_least FROM integer_values
)
GROUP BY series_id
"""
