import datetime
from collections import defaultdict
from math import exp
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shelfcast.operators import demand
from shelfcast.queries import forecasting
from shelfcast.queries.demand import future_horizon, prepare_daily_demand
from shelfcast.workspace import RunFolder
from tests.support import assert_same_rows


def reference_baseline_forecast(rows, num_blocks: int) -> list[dict]:
    series_by_product = defaultdict(list)
    predictions = []
    for row in sorted(rows, key=lambda row: row.date):
        series_by_product[row.art].append(row.orders)
    last_date = max(row.date for row in rows)
    for block in range(num_blocks):
        prior = fmean(
            value for series in series_by_product.values() for value in series
        )
        for art, series in series_by_product.items():
            weight = 1 / (1 + exp(-(len(series) - 20) / 500))
            level = weight * fmean(series) + (1 - weight) * prior
            for days_ahead in range(1, 32):
                series.append(
                    max(0.0, (level + series[-31]) / 2 if len(series) >= 31 else level)
                )
                date = last_date + datetime.timedelta(31 * block + days_ahead)
                predictions.append(
                    {"art": art, "date": date, "block": block, "orders": series[-1]}
                )
    return predictions


def with_running_total(series_df):
    history_window = demand.product_date_window().rowsBetween(
        Window.unboundedPreceding, -31
    )
    return series_df.withColumn("running_total", F.sum("orders").over(history_window))


def test_baseline_forecast_matches_reference_implementation(spark, data_dir):
    actual = forecasting.recursive_baseline_forecast(spark, data_dir).toArrow()
    expected = reference_baseline_forecast(
        prepare_daily_demand(spark, data_dir).collect(), 13
    )
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
