"""DuckDB SQL equivalents of the ``shapes`` queries that need no dynamic time warping."""

CATEGORY_CURVES = """
WITH months AS (
    SELECT generate_series(
        date_trunc('month', min(period)), date_trunc('month', max(period)), INTERVAL 1 MONTH
    )
    FROM category_history
),
totals AS (
    SELECT category, date_trunc('month', period)::DATE AS month,
           sum(sales) FILTER (NOT isnan(sales)) AS total
    FROM category_history WHERE category IS NOT NULL AND period IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT category, unnest((FROM months))::DATE AS month
    FROM (SELECT DISTINCT category FROM totals)
),
points AS (
    SELECT category, month, coalesce(total, 0) AS sales
    FROM grid LEFT JOIN totals USING (category, month)
)
SELECT *, if(min(sales) OVER curve = max(sales) OVER curve, 0,
             (sales - avg(sales) OVER curve) / stddev_pop(sales) OVER curve) AS standardized
FROM points WINDOW curve AS (PARTITION BY category)
"""
