"""DuckDB SQL equivalents of the ``demand`` queries."""


def build_cleaning_ctes(source: str) -> str:
    """Build the CTEs that derive ``days``, ``demand`` and ``series`` from ``source``."""
    return f"""
    usable AS (
        SELECT line_id, art, date, if(isnan(orders), NULL, orders) AS orders, category
        FROM {source} WHERE art IS NOT NULL AND date IS NOT NULL
    ),
    trimmed AS (
        SELECT * FROM usable
        QUALIFY date >= min(date) FILTER (orders > 0) OVER (PARTITION BY art)
    ),
    days AS (
        SELECT art, date, coalesce(sum(orders), 0) AS orders,
               arg_max(category, line_id) FILTER (category IS NOT NULL) AS category,
               count(*) AS lines
        FROM trimmed GROUP BY art, date
    ),
    neighbours AS (
        SELECT *, lag(orders, 2) OVER w AS lag_2, lag(orders, 1) OVER w AS lag_1,
               lead(orders, 1) OVER w AS lead_1, lead(orders, 2) OVER w AS lead_2
        FROM days WINDOW w AS (PARTITION BY art ORDER BY date)
    ),
    replacements AS (
        SELECT *, coalesce(list_avg([lag_2, lag_1, lead_1, lead_2]), orders) AS smoothed
        FROM neighbours
    ),
    demand AS (
        SELECT art, date, if(orders > 40, smoothed, orders) AS orders, category FROM replacements
    ),
    last_day AS (SELECT max(date) AS date FROM demand),
    extended AS (
        SELECT *, false AS is_future FROM demand
        UNION ALL
        SELECT art, (FROM last_day) + unnest(range(1, 32))::INT, NULL, NULL, true
        FROM (SELECT DISTINCT art FROM demand)
    ),
    series AS (
        SELECT * REPLACE (
            last_value(category IGNORE NULLS) OVER (PARTITION BY art ORDER BY date) AS category
        )
        FROM extended
    )"""


CLEANING_CTES = build_cleaning_ctes("order_lines")

DAILY_DEMAND = f"WITH {CLEANING_CTES} SELECT * FROM demand"

TRIMMED_LINES = f"WITH {CLEANING_CTES} SELECT * FROM trimmed"

DAILY_ROLLUP = f"WITH {CLEANING_CTES} SELECT * FROM days"

SPIKES = f"""
WITH {CLEANING_CTES}
SELECT art, date, orders, lag_2, lag_1, lead_1, lead_2, smoothed FROM replacements WHERE orders > 40
"""

DEMAND_WITH_HORIZON = f"WITH {CLEANING_CTES} SELECT * FROM series"

DEMAND_WITH_FILLED_CATEGORIES = f"""
WITH {CLEANING_CTES}
SELECT art, date, orders,
       coalesce(category, arg_min(category, date) OVER (PARTITION BY art)) AS category
FROM series WHERE NOT is_future
"""

DENSE_DAYS = f"""
WITH {CLEANING_CTES},
spans AS (SELECT art, min(date) AS first FROM days GROUP BY art),
calendar AS (
    SELECT art, first + unnest(range((FROM last_day) - first + 1))::INT AS date FROM spans
)
SELECT art, date, coalesce(days.orders, 0) AS orders, days.orders IS NULL AS filled
FROM calendar LEFT JOIN days USING (art, date)
"""

LINE_ISSUES = """
WITH lines AS (
    SELECT line_id, art, date, if(isnan(orders), NULL, orders) AS orders, category FROM order_lines
),
flags AS (
    SELECT art,
        art IS NULL AS null_art,
        date IS NULL AS null_date,
        category IS NULL AS null_category,
        orders IS NULL AS missing_orders,
        orders < 0 AS negative_orders,
        category IS NOT NULL AND category NOT IN (SELECT category FROM category_catalog)
            AS unknown_category,
        line_id > min(line_id) OVER (PARTITION BY art, date, orders, category) AS repeated_line,
        art IS NOT NULL AND date IS NOT NULL
            AND coalesce(date < min(date) FILTER (orders > 0) OVER (PARTITION BY art), true)
            AS before_first_sale,
        art IS NOT NULL AND date < max(date) OVER (PARTITION BY art ORDER BY line_id) AS late_line
    FROM lines
),
found AS (
    SELECT * FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE art) INTO NAME issue VALUE hit) WHERE hit
),
issues AS (
    SELECT unnest(['null_art', 'null_date', 'null_category', 'missing_orders', 'negative_orders',
                   'unknown_category', 'repeated_line', 'before_first_sale', 'late_line']) AS issue
)
SELECT issue, count(hit) AS lines, count(DISTINCT art) AS arts
FROM issues LEFT JOIN found USING (issue) GROUP BY issue
"""

HISTORY_PROFILE = f"""
WITH {CLEANING_CTES},
gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY art ORDER BY date) - 1 AS gap FROM usable)
SELECT art, min(date) AS first_date, min(date) FILTER (orders > 0) AS first_sale_date,
       max(date) AS last_date, count(DISTINCT date) AS days,
       greatest(coalesce(max(gap), 0), 0)::INT AS longest_gap,
       ((SELECT max(date) FROM usable) - max(date))::INT AS idle_days,
       count(DISTINCT category) AS categories
FROM gaps GROUP BY art
"""
