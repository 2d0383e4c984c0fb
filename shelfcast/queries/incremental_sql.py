"""DuckDB SQL equivalents of ``incremental``, fully recomputed from the order export and feed."""

from shelfcast.queries.demand_sql import build_cleaning_ctes
from shelfcast.queries.features_sql import ALL_FEATURES, build_feature_query
from shelfcast.queries.incremental import WATCHED_FEATURES

_ALL_LINES = """(
    SELECT [0, line_id] AS line_id, art, date, orders, category FROM order_lines
    UNION ALL
    SELECT DISTINCT [1, feed_id], art, date, orders, category FROM order_feed
)"""

MERGED_DEMAND = f"WITH {build_cleaning_ctes(_ALL_LINES)} SELECT * FROM demand"

REFRESHED_FEATURES = f"WITH {build_cleaning_ctes(_ALL_LINES)}" + build_feature_query(
    {name: ALL_FEATURES[name] for name in WATCHED_FEATURES},
    "art, date, orders, category",
)
