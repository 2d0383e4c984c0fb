"""Forecast accuracy metrics and backtesting against actual demand."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    reverse,
    trunc,
)

from shelfcast.functions.aggregates import rmse
from shelfcast.operators.demand import (
    HORIZON_DAYS,
    add_horizon,
    max_date_subquery,
    product_date_window,
)
from shelfcast.operators.feature_spec import DEFAULT_FEATURES, FeatureSpec
from shelfcast.operators.model import Boosting, forecast_horizon, train_model
from shelfcast.operators.model_data import FeatureBuilder, ModelData
from shelfcast.operators.publishing import first_date_of
from shelfcast.operators.splits import find_fold_boundaries
from shelfcast.session import create_small_df
from shelfcast.workspace import RunFolder, checkpoint_df


def score_naive_baseline(training: DataFrame) -> DataFrame:
    """Compute per-fold RMSE of a naive 31-row lag forecast, the baseline for tuned models."""
    lagged = lag("orders", HORIZON_DAYS, 0.0).over(product_date_window())
    df = checkpoint_df(
        training.select(
            "art", "date", "orders", greatest(lagged, lit(0.0)).alias("naive")
        )
    )
    folds = find_fold_boundaries(df)
    rmse_by_fold = dict(
        df.groupBy(folds.test_fold).agg(rmse(df.orders, df.naive)).collect()
    )
    errors = [rmse_by_fold.get(fold) for fold in range(folds.sizes.count)]
    score = None if None in errors else fmean(errors)
    return create_small_df(
        df.sparkSession,
        [
            (fold, folds.sizes.train_rows(fold), folds.sizes.test_rows, error, score)
            for fold, error in enumerate(errors)
        ],
        "fold INT, train_rows BIGINT, test_rows BIGINT, rmse DOUBLE, score DOUBLE",
    )


def pair_with_actuals(forecast: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Inner-join forecasts to actuals, returning ``art, date, category, forecast, actual``."""
    actuals_df = daily_totals.select("art", "date", col("orders").alias("actual"))
    predictions_df = forecast.select(
        "art", "date", "category", col("orders").alias("forecast")
    )
    return predictions_df.join(actuals_df, ["art", "date"])


def block_accuracy(forecast: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute RMSE and bias per product and 31-day block, starting at the first forecast date."""
    block = floor(datediff("date", first_date_of(forecast)) / HORIZON_DAYS).cast("int")
    return (
        pair_with_actuals(forecast, daily_totals)
        .withColumn("block", block)
        .groupBy("art", "block")
        .agg(
            count("*").alias("days"),
            rmse(col("actual"), col("forecast")).alias("rmse"),
            avg(col("forecast") - col("actual")).alias("bias"),
        )
    )


def weekly_accuracy(pairs: DataFrame) -> DataFrame:
    """Aggregate ``pair_with_actuals`` to volumes and RMSE per category and week (Monday start)."""
    return pairs.groupBy("category", trunc("date", "week").alias("week_start")).agg(
        count("*").alias("pairs"),
        F.sum("actual").alias("actual_orders"),
        F.sum("forecast").alias("forecast_orders"),
        rmse(col("actual"), col("forecast")).alias("rmse"),
    )


def backtest(
    demand: DataFrame,
    holidays: DataFrame | None,
    boosting: Boosting,
    features: FeatureSpec | FeatureBuilder = DEFAULT_FEATURES,
) -> DataFrame:
    """Hold out the last 31 days and forecast them with a model trained only on earlier data.

    Each row has an ``actual``, a ``prediction`` and a ``baseline``: the mean of the product's last
    31 rows before the holdout period.
    """
    run = RunFolder(demand.sparkSession)
    demand = run.table("demand", lambda: demand, split_by="art")
    cutoff = date_sub(max_date_subquery(demand), HORIZON_DAYS)
    train_df = demand.filter(col("date") <= cutoff)
    data = ModelData.build(add_horizon(train_df, cutoff), holidays, features, run)
    predictions_df = forecast_horizon(train_model(data, boosting), data)

    recent_df = data.product_states().select(
        "art", explode(reverse("latest")).alias("orders")
    )
    baselines_df = recent_df.groupBy("art").agg(avg("orders").alias("baseline"))
    pairs_df = pair_with_actuals(predictions_df, demand.filter(col("date") > cutoff))
    return pairs_df.join(baselines_df, "art").select(
        "art", "date", "actual", "baseline", col("forecast").alias("prediction")
    )
