"""Compare each query that is expressible in SQL with its reference SQL run on DuckDB."""

import pytest

from shelfcast.queries import (
    demand,
    demand_sql,
    files,
    files_sql,
    seasonality,
    seasonality_sql,
    shapes,
    shapes_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    demand.prepare_daily_demand: demand_sql.DAILY_DEMAND,
    demand.trim_before_first_sale: demand_sql.TRIMMED_LINES,
    demand.daily_rollup: demand_sql.DAILY_ROLLUP,
    demand.spike_report: demand_sql.SPIKES,
    demand.future_horizon: demand_sql.DEMAND_WITH_HORIZON,
    demand.fill_missing_categories: demand_sql.DEMAND_WITH_FILLED_CATEGORIES,
    demand.densify_sku_days: demand_sql.DENSE_DAYS,
    demand.order_input_audit: demand_sql.LINE_ISSUES,
    demand.sku_history_profile: demand_sql.HISTORY_PROFILE,
    seasonality.category_coverage: seasonality_sql.CATEGORY_COVERAGE,
    seasonality.category_daily_series: seasonality_sql.CATEGORY_SERIES,
    seasonality.correctable_forecast_rows: seasonality_sql.CORRECTABLE_ROWS,
    seasonality.reference_year_lookup: seasonality_sql.SAME_DAY_SALES,
    shapes.category_demand_curves: shapes_sql.CATEGORY_CURVES,
    files.export_sorted_orders: files_sql.SORTED_ORDERS,
    files.publish_forecast: files_sql.PUBLISHED_FORECAST,
    files.forecast_preview: files_sql.FORECAST_PREVIEW,
    tables.clean_upload_values: tables_sql.CLEANED_UPLOADS,
    tables.table_append: tables_sql.PLANS_WITH_UPLOADS,
    tables.table_replace: tables_sql.REPLACED_QUANTITIES,
    tables.table_create_with_key: tables_sql.KEY_VIOLATIONS,
    tables.table_upsert: tables_sql.MERGED_PLANS,
    tables.table_update_by_key: tables_sql.CORRECTED_PLANS,
    tables.table_update_outcomes: tables_sql.UPDATE_OUTCOMES,
    tables.invalid_plan_updates: tables_sql.INVALID_UPDATES,
    tables.table_update_where: tables_sql.PLANS_CAPPED_AT_STOCK,
    tables.table_delete_where: tables_sql.PLANS_WITH_STOCK_AND_ORDERS,
    tables.table_query: tables_sql.FORECAST_AGAINST_PLAN,
    tables.table_columns: tables_sql.DECLARED_COLUMNS,
    tables.table_truncate_and_drop: tables_sql.TABLE_LIFECYCLE,
    tables.database_round_trip: tables_sql.CLEANED_PLANS_WITH_UPLOADS,
    streams.stream_daily_demand: streams_sql.FEED_TOTALS,
    streams.stream_cleaned_demand: streams_sql.CLEANED_FEED,
    streams.stream_latest_features: streams_sql.DEMAND_LEVELS,
    streams.stream_forecast_error: streams_sql.WEEKLY_FORECAST_ERROR,
    streams.stream_plan_updates: tables_sql.CORRECTED_PLANS,
}

QUERIES_WITH_LOOKUPS = [
    demand.trim_before_first_sale,
    demand.order_input_audit,
    seasonality.correctable_forecast_rows,
    seasonality.reference_year_lookup,
    tables.table_create_with_key,
    tables.table_update_outcomes,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_empty_input(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_with_broadcast_disabled(spark, odd_dir, no_broadcast, query):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))
