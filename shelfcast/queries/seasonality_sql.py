"""DuckDB SQL equivalents of the ``seasonality`` queries that need no seasonal decomposition."""

_TOTALS_CTE = """
totals AS (
    SELECT category, period, coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS sales
    FROM category_history WHERE category IS NOT NULL AND period IS NOT NULL GROUP BY ALL
)"""

CATEGORY_COVERAGE = """
SELECT category, bool_or(source = 'history') AS in_history,
       bool_or(source = 'forecast') AS in_forecast, count(DISTINCT source) = 2 AS is_common,
       count(DISTINCT period) AS history_days, count(DISTINCT art) AS skus
FROM (
    SELECT 'history' AS source, category, period FROM category_history
    UNION ALL BY NAME
    SELECT 'forecast' AS source, category, art FROM sku_forecasts
)
WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_SERIES = f"""
WITH {_TOTALS_CTE},
spans AS (
    SELECT category, min(period) AS first, max(period) - min(period) + 1 AS days
    FROM totals GROUP BY category HAVING days >= 7
),
calendar AS (SELECT category, first + unnest(range(days))::INT AS period FROM spans)
SELECT c.category, c.period, sales, c.period > t.period AS filled,
       max(sales) OVER (PARTITION BY c.category) AS max_sales,
       sales / nullif(max_sales, 0) AS sales_normalized
FROM calendar c ASOF JOIN totals t ON c.category = t.category AND c.period >= t.period
"""

CORRECTABLE_ROWS = """
SELECT art, date, orders, category, max(orders) OVER series AS max_orders,
       orders / nullif(max_orders, 0) AS orders_normalized
FROM sku_forecasts WHERE category IN (SELECT category FROM category_history)
WINDOW series AS (PARTITION BY category, art)
QUALIFY count(*) OVER series >= 7
"""

SAME_DAY_SALES = f"""
WITH {_TOTALS_CTE},
found AS (
    SELECT art, date, f.category, sales AS direct,
        last_value(sales IGNORE NULLS) OVER (PARTITION BY art, f.category ORDER BY date) AS earlier,
        last_value(sales IGNORE NULLS) OVER (PARTITION BY art, f.category ORDER BY date DESC)
            AS later
    FROM sku_forecasts f
    LEFT JOIN (FROM totals WHERE sales > 0 AND year(period) = 2024) t
        ON t.category = f.category AND month(period) = month(date) AND day(period) = day(date)
)
SELECT art, date, category, coalesce(earlier, later) AS reference_sales,
       CASE WHEN direct IS NOT NULL THEN 'direct' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS source
FROM found
"""
