"""DuckDB SQL equivalents of the queries in ``validation``."""

from shelfcast.queries.demand_sql import CLEANING_CTES
from shelfcast.queries.features_sql import ALL_FEATURES, build_feature_query
from shelfcast.queries.streams_sql import FEED_DAYS_CTE


def _encoded(smoothing: int, prior: str) -> str:
    weight = f"1 / (1 + exp(-(count(*) - 20) / {smoothing}))"
    return f"{weight} * avg(orders) + (1 - {weight}) * {prior}"


def _split_label_sql(validation_days: int) -> str:
    return f"""CASE WHEN date > (FROM last_day) THEN 'test'
        WHEN date > (FROM last_day) - {validation_days} THEN 'validation' ELSE 'train' END"""


_TRAINING_CTES = (
    f"{CLEANING_CTES}, training AS (FROM series WHERE date <= (FROM last_day) - 31)"
)

_ENCODING_CTES = f"""{_TRAINING_CTES},
overall AS (SELECT avg(orders) FROM training),
levels AS (
    SELECT 'art' AS feature, art AS level, count(*) AS row_count, (FROM overall) AS prior,
           {_encoded(500, "(FROM overall)")} AS encoded
    FROM training GROUP BY art
    UNION ALL
    SELECT 'category', category, count(*), (FROM overall), {_encoded(12, "(FROM overall)")}
    FROM training GROUP BY category
),
encoded_series AS (
    SELECT art, date, category, coalesce(a.encoded, (FROM overall)) AS art_encoded,
           coalesce(c.encoded, (FROM overall)) AS category_encoded
    FROM series
    LEFT JOIN (FROM levels WHERE feature = 'art') a ON a.level = art
    LEFT JOIN (FROM levels WHERE feature = 'category') c ON c.level IS NOT DISTINCT FROM category
)"""

_FOLD_CTES = f"""{_TRAINING_CTES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, art) - 1 AS position,
           greatest(lag(orders, 31, 0) OVER (PARTITION BY art ORDER BY date), 0) AS naive
    FROM training
),
folds AS (
    SELECT fold, n - (3 - fold) * (n // 4) AS train_rows, n // 4 AS test_rows
    FROM (SELECT unnest([0, 1, 2]) AS fold, (SELECT count(*) FROM training) AS n)
),
tested AS (
    SELECT numbered.*, fold FROM numbered
    LEFT JOIN folds ON position >= train_rows AND position < train_rows + test_rows
)"""

TIME_SPLIT = f"""
WITH {CLEANING_CTES} SELECT art, date, {_split_label_sql(31)} AS split, {_split_label_sql(75)} AS long_split FROM series
"""

FOLD_POSITIONS = (
    f"WITH {_FOLD_CTES} SELECT art, date, position, fold AS test_fold FROM tested"
)

ENCODING_LEVELS = f"WITH {_ENCODING_CTES} SELECT * FROM levels"

ENCODED_SERIES = f"WITH {_ENCODING_CTES} SELECT * FROM encoded_series"

FOLD_ENCODINGS = f"""
WITH {_FOLD_CTES},
trained AS (
    SELECT *, avg(orders) OVER (PARTITION BY fold) AS prior
    FROM numbered JOIN folds ON position < train_rows
),
arts AS (
    SELECT fold, art, {_encoded(500, "min(prior)")} AS encoded FROM trained GROUP BY fold, art
),
categories AS (
    SELECT fold, category, {_encoded(12, "min(prior)")} AS encoded
    FROM trained GROUP BY fold, category
)
SELECT t.art, t.date, t.fold, coalesce(a.encoded, prior) AS art_encoded,
       coalesce(c.encoded, prior) AS category_encoded
FROM tested t
JOIN (SELECT fold, min(prior) AS prior FROM trained GROUP BY fold) p ON p.fold = t.fold
LEFT JOIN arts a ON a.fold = t.fold AND a.art = t.art
LEFT JOIN categories c ON c.fold = t.fold AND c.category IS NOT DISTINCT FROM t.category
"""

MODEL_INPUTS = f"""
WITH {_ENCODING_CTES},
features AS ({build_feature_query(ALL_FEATURES, "art, date, orders")})
SELECT art, date, {_split_label_sql(31)} AS split, orders AS label,
       ["{'", "'.join(sorted([*ALL_FEATURES, "art_encoded", "category_encoded"]))}"] AS inputs,
       (193 - list_count(inputs))::INT AS missing_inputs
FROM features JOIN encoded_series USING (art, date)
"""

NAIVE_FOLD_ERRORS = f"""
WITH {_FOLD_CTES},
errors AS (SELECT fold, sqrt(avg((naive - orders) ** 2)) AS rmse FROM tested GROUP BY fold)
SELECT fold, train_rows, test_rows, rmse, avg(rmse) OVER () AS score
FROM folds LEFT JOIN errors USING (fold)
"""

BLOCK_ACCURACY = f"""
WITH {FEED_DAYS_CTE}
SELECT art, ((date - (SELECT min(date) FROM sku_forecasts)) // 31)::INT AS block, count(*) AS days,
       sqrt(avg((f.orders - a.orders) ** 2)) AS rmse, avg(f.orders - a.orders) AS bias
FROM sku_forecasts f JOIN feed_days a USING (art, date) GROUP BY 1, 2
"""
