import random
from collections import defaultdict
from math import inf

import pytest
from pyspark.sql.functions import expr
from shelfcast.queries import seasonality as queries
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples

PRODUCT_WEEKLY_FACTORS = [1, 1, 1, 1, 1, 2, 0.5]
MARKET_WEEKLY_FACTORS = [1.25, 0.8, 1, 1, 1, 1, 1]


def group_rows(df, *keys: str, order: str) -> dict:
    groups = defaultdict(list)
    for row in df.orderBy(order).collect():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_category_factors_match_reference_stl(spark, odd_dir):
    factors_df = queries.category_seasonal_factors(spark, odd_dir)
    series_cols = ["category", "period", "sales"]
    series_df = queries.category_daily_series(spark, odd_dir)
    assert_same_rows(factors_df.select(series_cols), series_df.select(series_cols))
    assert factors_df.filter("sales <= 0 AND trend IS NOT NULL").isEmpty()
    for rows in group_rows(
        factors_df.filter("sales > 0"), "category", order="period"
    ).values():
        sales = [row.sales for row in rows]
        _, seasonal = brute_force.stl_decompose(sales)
        assert [row.seasonal_factor for row in rows] == pytest.approx(
            seasonal, rel=1e-5
        )
        reconstructed_sales = [
            row.trend * row.seasonal_factor * row.residual for row in rows
        ]
        assert reconstructed_sales == pytest.approx(sales)


def test_product_factors_match_reference_stl(spark, data_dir):
    result_df = queries.deseasonalize_forecast(spark, data_dir)
    assert result_df.count() == len(
        brute_force.read_dataset_rows(data_dir, "sku_forecasts")
    )
    assert result_df.filter("orders = 0 AND own_factor IS NOT NULL").isEmpty()
    for rows in group_rows(
        result_df.filter("orders > 0"), "art", "category", order="date"
    ).values():
        if len(rows) < 7:
            assert {(row.own_factor, row.deseasonalized) for row in rows} == {
                (None, None)
            }
        elif len(rows) >= 56:
            _, seasonal = brute_force.stl_decompose([row.orders for row in rows])
            factors = [row.orders / row.deseasonalized for row in rows]
            assert factors == pytest.approx(seasonal, rel=1e-5)


def test_skip_report_matches_unchanged_series(spark, odd_dir):
    adjusted_df = queries.seasonal_correction_job(spark, odd_dir)
    changed_expr = expr("any(orders != adjusted_orders) AS changed")
    unchanged_df = (
        adjusted_df.groupBy("category", "art").agg(changed_expr).filter("NOT changed")
    )
    skipped_df = queries.seasonal_skip_report(spark, odd_dir).filter(
        "level = 'product'"
    )
    assert_same_rows(skipped_df.select("category", "art"), unchanged_df.drop("changed"))


def test_correction_is_unaffected_by_date_formats_and_product_names(spark, data_dir):
    result_df = queries.correct_delivered_forecast_job(spark, data_dir, period=7)
    assert_same_rows(
        result_df.drop("nazvanie"), queries.seasonal_correction_job(spark, data_dir)
    )
    lines = sorted(
        brute_force.read_dataset_rows(data_dir, "order_lines"),
        key=lambda line: line["line_id"],
    )
    names = {
        line["art"]: line["nazvanie"] for line in lines if line["nazvanie"] is not None
    }
    assert all(
        names.get(art) == name
        for art, name in collect_sorted_tuples(result_df.select("art", "nazvanie"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.seasonal_correction_job,
        queries.correct_delivered_forecast_job,
        queries.seasonal_correction_impact,
        queries.seasonal_skip_report,
        queries.deseasonalize_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
