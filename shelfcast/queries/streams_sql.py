"""DuckDB SQL batch equivalents of the order feed queries in ``streams``."""

from shelfcast.queries.demand_sql import build_cleaning_ctes

_FEED_LINES = (
    "(SELECT DISTINCT feed_id AS line_id, art, date, orders, category FROM order_feed)"
)

FEED_DAYS_CTE = f"""
feed_days AS (
    SELECT art, date, coalesce(sum(orders) FILTER (NOT isnan(orders)), 0) AS orders,
           arg_max(category, line_id) FILTER (category IS NOT NULL) AS category, count(*) AS lines
    FROM {_FEED_LINES} WHERE art IS NOT NULL AND date IS NOT NULL GROUP BY art, date
)"""

FEED_TOTALS = f"WITH {FEED_DAYS_CTE} SELECT * FROM feed_days"

CLEANED_FEED = f"""
WITH {build_cleaning_ctes(_FEED_LINES)}
SELECT art, date, days.orders AS total, demand.orders FROM days JOIN demand USING (art, date)
"""

DEMAND_LEVELS = f"""
WITH {FEED_DAYS_CTE},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY art ORDER BY date DESC) - 1 AS age FROM feed_days
)
SELECT art, max(date) AS last_date, count(*) AS days,
       if(count(*) >= 31, avg(orders) FILTER (age < 31), NULL) AS mean_31,
       if(count(*) >= 31, stddev_samp(orders) FILTER (age < 31), NULL) AS std_31,
       sum(orders * pow(0.99, age)) / sum(pow(0.99, age)) AS ewm_alpha_0_01
FROM aged GROUP BY art
"""

WEEKLY_FORECAST_ERROR = f"""
WITH {FEED_DAYS_CTE}
SELECT f.category, date_trunc('week', date)::DATE AS week_start, count(*) AS pairs,
       sum(a.orders) AS actual_orders, sum(f.orders) AS forecast_orders,
       sqrt(avg((f.orders - a.orders) ** 2)) AS rmse
FROM sku_forecasts f JOIN feed_days a USING (art, date) GROUP BY 1, 2
"""
