"""DuckDB SQL equivalents of the export queries in ``files``."""

SORTED_ORDERS = """
SELECT row_number() OVER (ORDER BY art NULLS LAST, date NULLS LAST, line_id) AS position,
       line_id, art, date, if(isnan(orders), NULL, orders) AS orders, category
FROM order_lines
"""

PUBLISHED_FORECAST = """
SELECT f.date - 31 AS date, greatest(orders, 0) * 1.30 AS orders, art, category
FROM sku_forecasts f
WHERE f.date - 31 BETWEEN (SELECT min(date) - 1 FROM sku_forecasts) AND DATE '2025-12-31'
"""

FORECAST_PREVIEW = """
SELECT (row_number() OVER (ORDER BY date, art))::INT AS position, date, orders, art, category
FROM sku_forecasts QUALIFY position <= 10
"""
