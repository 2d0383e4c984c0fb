import random
from itertools import product
from math import inf
from statistics import correlation, covariance, variance

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shelfcast.operators import demand, features
from shelfcast.operators.ewm import add_exponential_means
from shelfcast.operators.feature_arrays import series_features
from shelfcast.operators.feature_spec import DEFAULT_FEATURES, FeatureSpec
from tests.support import assert_same_rows, column, day, create_series_df, setting

SHORT_SPEC = FeatureSpec(frames=(3,), lags=(3,))
SPECS = [DEFAULT_FEATURES, FeatureSpec(gap=31), FeatureSpec((4,), (2,), 3)]


def random_values(count: int, seed: int = 0) -> list[float]:
    rng = random.Random(seed)
    return [rng.uniform(-1, 30) for _ in range(count)]


@pytest.fixture(params=["windows", "arrays"])
def derive(request):
    """Return the window-based or array-based implementation of the demand features."""
    if request.param == "windows":
        return features.demand_features
    return lambda series_df, spec: series_features(series_df, spec).unpacked()


@pytest.fixture
def last_row(spark, derive):
    def get_last_row(values, spec=SHORT_SPEC):
        return (
            derive(create_series_df(spark, a=values), spec)
            .orderBy(desc("date"))
            .first()
        )

    return get_last_row


def test_feature_table_has_191_features(spark):
    features_df = features.build_feature_table(create_series_df(spark, a=[1]))
    assert features_df.columns[:4] == ["art", "date", "orders", "category"]
    assert len(set(features_df.columns[4:])) == len(features_df.columns[4:]) == 191


def test_rolling_statistics_match_known_values(last_row):
    expected = {
        "weighted_ma_3": 2.666667,
        "sum_3": 7,
        "range_3": 3,
        "std_3": 1.527525,
        "variance_3": 2.333333,
        "cv_3": 0.654654,
        "quantile_25_3": 1.5,
        "median_3": 2,
        "quantile_75_3": 3,
        "cumprod_3": 8,
        "trend_3": 1.5,
        "corr_orders_lag3_3": 0.327327,
        "cov_orders_lag3_3": 0.5,
    }
    row = last_row([2, 4, 3, 1, 2, 4, 1000])
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_constant_window_has_exactly_zero_variance(last_row):
    row = last_row([1, 2, 3, 0.1, 0.1, 0.1, 5])
    assert (row.variance_3, row.trend_3, row.cov_orders_lag3_3) == (0, 0, 0)
    assert row.corr_orders_lag3_3 is None
    assert last_row([0, 0, 0, 5]).cv_3 is None


def test_rolling_product_overflows_to_infinity_not_nan(last_row):
    assert last_row([1e200, -1e200, 1, 0]).cumprod_3 == -inf
    assert last_row([1e200, 1e200, 0, 0]).cumprod_3 == 0


def test_outlier_outside_window_does_not_affect_rolling_features(last_row):
    values = random_values(200)
    names = DEFAULT_FEATURES.rolling_names
    baseline_row, outlier_row = (
        last_row([first, *values], DEFAULT_FEATURES) for first in (1, -1e15)
    )
    assert [outlier_row[name] for name in names] == [
        baseline_row[name] for name in names
    ]


@pytest.mark.parametrize("level", [1e6, 1e8, 1e9])
def test_moments_of_high_mean_low_variance_series_match_two_pass_algorithm(
    last_row, level
):
    noise = random.Random(0).choices([0, 0.25, 1, 2.5, 4], k=200)
    row = last_row([level + value for value in [*noise, 0]], DEFAULT_FEATURES)
    for n, lag in product(DEFAULT_FEATURES.frames, DEFAULT_FEATURES.lags):
        window = noise[-n:]
        lagged = noise[-n - lag : -lag]
        actual = [
            row[f"{name}_{n}"]
            for name in ("variance", f"cov_orders_lag{lag}", f"corr_orders_lag{lag}")
        ]
        expected = [
            variance(window),
            covariance(window, lagged),
            correlation(window, lagged),
        ]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_correlation_never_exceeds_one(spark, derive):
    features_df = derive(
        create_series_df(spark, a=[1e8 + 0.1 * n for n in range(300)]), DEFAULT_FEATURES
    )
    min_corr, max_corr = features_df.agg(
        F.min("corr_orders_lag31_60"), F.max("corr_orders_lag31_60")
    ).first()
    assert 1 - 1e-6 < min_corr <= max_corr <= 1


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    holes=st.sets(st.integers(0, 199), max_size=2),
    frame=st.sampled_from([2, 30, 47, 61]),
    lag=st.integers(1, 40),
    gap=st.sampled_from([1, 2, 31]),
)
def test_features_match_pandas_for_any_window_size(spark, seed, holes, frame, lag, gap):
    values = [
        None if i in holes else value
        for i, value in enumerate(random_values(200, seed))
    ]
    spec = FeatureSpec((frame,), (lag,), gap)
    series_df = create_series_df(spark, a=values)
    window_features = (
        features.demand_features(series_df, spec).orderBy("date").toArrow()
    )
    assert_same_rows(
        series_features(series_df, spec).unpacked(), window_features, tolerance=1e-6
    )
    actual_pdf = window_features.to_pandas()

    orders = pd.Series(values, dtype=float)
    window = orders.shift(gap).rolling(frame)
    lagged = orders.shift(gap + lag)
    expected = {
        f"mean_{frame}": window.mean(),
        f"min_{frame}": window.min(),
        f"variance_{frame}": window.var(),
        f"quantile_75_{frame}": window.quantile(0.75),
        f"cov_orders_lag{lag}_{frame}": window.cov(lagged),
        f"corr_orders_lag{lag}_{frame}": window.corr(lagged),
        "ewm_span_5_shift_31": orders.shift(31).ewm(span=5).mean(),
    }
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            actual_pdf[name].astype(float), expected_values, atol=1e-6, err_msg=name
        )


@pytest.mark.parametrize(
    ("values", "means"),
    [([1, 2, 4], [1, 5 / 3, 3]), ([None, 1, None, 4], [None, 1, 1, 3.4])],
)
def test_exponential_means_match_known_values(spark, values, means):
    ewm_df = add_exponential_means(
        create_series_df(spark, a=values), {"mean": 0.5}, shift=0
    )
    assert column(ewm_df, "mean") == pytest.approx(means)


def test_exponential_means_are_numerically_stable_on_long_series(spark):
    values = random_values(12_000)
    decays = {"slow": 0.999, "fast": 0.01}
    ewm_df = add_exponential_means(create_series_df(spark, a=values), decays, shift=0)
    for name, decay in decays.items():
        expected = pd.Series(values).ewm(alpha=1 - decay).mean()
        np.testing.assert_allclose(column(ewm_df, name), expected, atol=1e-10)


def test_calendar_features_at_year_boundary_with_fixed_holidays(spark):
    dates_df = spark.createDataFrame(
        [(day(364),), (day(372),), (day(374),)], "date DATE"
    )
    names = [
        "year",
        "week_of_year",
        "day_of_week",
        "is_weekend",
        "week_of_month",
        "is_holiday",
    ]
    rows = features.add_calendar(dates_df).orderBy("date").select(*names).collect()
    assert rows == [(2024, 1, 0, 0, 5, 0), (2025, 2, 1, 0, 2, 1), (2025, 2, 3, 0, 2, 0)]


def test_latest_features_match_full_recompute(spark):
    series_df = create_series_df(
        spark, a=random_values(400), b=random_values(400, 1), same=[1] * 50
    )
    start_date = expr(
        "CASE art WHEN 'a' THEN DATE '2024-12-01' WHEN 'b' THEN DATE '2024-01-09' END"
    )
    latest_df = series_features(series_df, wanted=col("date") >= start_date).unpacked()
    assert_same_rows(
        latest_df, features.demand_features(series_df).where(col("date") >= start_date)
    )


@pytest.mark.parametrize("batch_rows", ["7", "400", "10000"])
def test_array_features_match_window_features_for_any_batch_size(spark, batch_rows):
    values_by_art = {
        f"p{length}": random_values(length, length)
        for length in (*range(1, 40), 400, 4000)
    }
    series_df = create_series_df(spark, **values_by_art)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        actual = series_features(series_df).unpacked().toArrow()
    assert_same_rows(actual, features.demand_features(series_df))


@pytest.mark.parametrize("spec", SPECS)
def test_features_do_not_leak_between_short_series(spark, spec):
    lengths = random.Random(0).choices([1, 1, 1, 2, 5, 33, 70], k=600)
    series_df = create_series_df(
        spark, **{f"p{i}": random_values(n, i) for i, n in enumerate(lengths)}
    )
    actual_df = series_features(series_df, spec).unpacked()
    assert_same_rows(actual_df, features.demand_features(series_df, spec))


def test_limit_fills_missing_and_clips_infinite_features(spark):
    series_df = create_series_df(spark, a=[1e200, 1e200, 1, -1e200, 5])
    clipped_df = series_features(series_df, SHORT_SPEC, limit=1e300).unpacked()
    assert column(clipped_df, "cumprod_3") == [-1e300, -1e300, -1e300, 1e300, -1e300]
