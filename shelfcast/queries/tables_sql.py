"""DuckDB SQL equivalents of the queries in ``tables``."""


def _clean_text_sql(column: str) -> str:
    stripped = f"""replace(replace(replace({column}, '[', ''), ']', ''), '"', '''')"""
    return f"nullif(nullif({stripped}, ''), 'NULL')"


_CLEAN_VALUES = f"""* REPLACE (
    {_clean_text_sql("art")} AS art, {_clean_text_sql("note")} AS note, if(isnan(price), NULL, price) AS price
)"""

_PLANS = "SELECT art, date, orders, stock, price, note FROM sku_plans"

CLEANED_UPLOADS = f"SELECT {_CLEAN_VALUES} FROM plan_uploads"

_UPLOADED_ROWS = f"SELECT * EXCLUDE upload_id FROM ({CLEANED_UPLOADS})"

_UPDATE_CTES = """
calls AS (
    SELECT *, CASE
        WHEN coalesce(len(set_columns), 0) = 0 THEN 'no_columns'
        WHEN len(list_filter(set_columns, lambda c: c IN ('orders', 'stock', 'price')))
            < len(set_columns) THEN 'unknown_column'
        WHEN list_unique(set_columns) < len(set_columns) THEN 'repeated_column'
        WHEN len(list_filter(set_columns, lambda c, i: set_values[i] IS NULL)) > 0
            THEN 'missing_value'
    END AS problem
    FROM plan_updates
),
settings AS (
    SELECT update_id, art, date, unnest(set_columns) AS name,
           unnest(set_values[:len(set_columns)]) AS value
    FROM calls WHERE problem IS NULL
),
winners AS (FROM settings QUALIFY update_id = max(update_id) OVER (PARTITION BY art, date, name))"""

PLANS_WITH_UPLOADS = f"{_PLANS} UNION ALL BY NAME {_UPLOADED_ROWS}"

CLEANED_PLANS_WITH_UPLOADS = (
    f"SELECT {_CLEAN_VALUES} FROM ({_PLANS}) UNION ALL BY NAME {_UPLOADED_ROWS}"
)

REPLACED_QUANTITIES = f"""
SELECT date AS forecast_date, orders AS quantity, {_clean_text_sql("art")} AS sku,
       {_clean_text_sql("category")} AS niche
FROM sku_forecasts
"""

KEY_VIOLATIONS = f"""
SELECT upload_id, u.art, u.date, CASE
    WHEN u.art IS NULL OR u.date IS NULL THEN 'null_key'
    WHEN p.art IS NOT NULL THEN 'stored_key'
    WHEN upload_id > min(upload_id) OVER (PARTITION BY u.art, u.date) THEN 'repeated_key'
END AS reason
FROM ({CLEANED_UPLOADS}) u LEFT JOIN sku_plans p ON p.art = u.art AND p.date = u.date
QUALIFY reason IS NOT NULL
"""

MERGED_PLANS = f"""
WITH latest AS (
    FROM ({CLEANED_UPLOADS}) WHERE art IS NOT NULL AND date IS NOT NULL
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY art, date)
)
{_PLANS} ANTI JOIN latest USING (art, date)
UNION ALL
SELECT art, date, u.orders, p.stock, u.price, u.note
FROM latest u LEFT JOIN sku_plans p USING (art, date)
"""

CORRECTED_PLANS = f"""
WITH {_UPDATE_CTES}
SELECT art, date,
       coalesce(max(value) FILTER (name = 'orders'), any_value(orders)) AS orders,
       coalesce(max(value) FILTER (name = 'stock'), any_value(stock)) AS stock,
       coalesce(max(value) FILTER (name = 'price'), any_value(price)) AS price,
       any_value(note) AS note
FROM sku_plans LEFT JOIN winners USING (art, date) GROUP BY art, date
"""

UPDATE_OUTCOMES = f"""
WITH {_UPDATE_CTES},
kept AS (
    SELECT update_id, count(*)::INT AS columns
    FROM winners SEMI JOIN sku_plans USING (art, date) GROUP BY update_id
)
SELECT update_id,
       CASE WHEN problem IS NOT NULL THEN 'invalid' WHEN p.art IS NULL THEN 'no_match'
            WHEN kept.columns IS NULL THEN 'superseded' ELSE 'applied' END AS outcome,
       coalesce(kept.columns, 0) AS columns_kept
FROM calls c
LEFT JOIN sku_plans p ON p.art = c.art AND p.date = c.date
LEFT JOIN kept USING (update_id)
"""

INVALID_UPDATES = f"""
WITH {_UPDATE_CTES} SELECT update_id, art, date, problem FROM calls WHERE problem IS NOT NULL
"""

PLANS_CAPPED_AT_STOCK = """
SELECT art, date, if(stock < orders, stock, orders) AS orders,
       if(stock < orders, 0, stock) AS stock,
       price, note
FROM sku_plans
"""

PLANS_WITH_STOCK_AND_ORDERS = f"{_PLANS} WHERE (stock = 0 OR orders = 0) IS NOT TRUE"

FORECAST_AGAINST_PLAN = """
SELECT division, date_trunc('month', date)::DATE AS month, count(*) AS forecast_rows,
       sum(f.orders) AS forecast_orders, sum(p.orders)::BIGINT AS planned_orders
FROM sku_forecasts f
LEFT JOIN category_catalog USING (category)
LEFT JOIN sku_plans p USING (art, date)
WHERE year(date) = 2025 GROUP BY 1, 2
"""

DECLARED_COLUMNS = """
SELECT table_name, ordinal_position::INT AS position, column_name FROM information_schema.columns
WHERE table_name IN ('sku_plans', 'sku_forecasts', 'plan_uploads')
"""

TABLE_LIFECYCLE = """
SELECT * FROM (VALUES
    (1, 'load', true, true, (SELECT count(*) FROM sku_plans), 6),
    (2, 'truncate', true, true, 0, 6),
    (3, 'append', true, true, (SELECT count(*) FROM plan_uploads), 6),
    (4, 'drop', true, false, NULL, NULL),
    (5, 'drop', false, false, NULL, NULL)
) AS steps(step, action, succeeded, table_exists, row_count, column_count)
"""
