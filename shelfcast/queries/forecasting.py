"""Model training, hyperparameter tuning and forecasting queries.

These queries use small models so that they finish in seconds to minutes on one machine. The jobs
in ``shelfcast.plans`` accept any model size and default to production sizes.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import schemas
from shelfcast.operators import accuracy, recursion, tuning
from shelfcast.operators.demand import HORIZON_DAYS
from shelfcast.operators.feature_spec import FeatureSpec
from shelfcast.operators.model import (
    Boosting,
    DemandModel,
    forecast_horizon,
    train_model,
)
from shelfcast.operators.model_data import ModelData
from shelfcast.operators.publishing import Publication
from shelfcast.plans.forecast_job import ForecastSettings, run_forecast
from shelfcast.plans.forecast_refresh import refresh_forecast
from shelfcast.plans.scheduled_chain import run_chain
from shelfcast.queries.demand import future_horizon, prepare_daily_demand
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.datasets import dataset_path, read_dataset
from shelfcast.sources.tables import Table, create_scratch_schema
from shelfcast.workspace import RunFolder, create_scratch_folder

SMALL_MODEL = Boosting(trees=6, depth=4, learning_rate=0.3)
SMALL_SEARCH = tuning.SearchSpace(trees=(3, 6), depth=(3, 5))
PLANNING_YEAR = Publication(end_date=datetime.date(2025, 12, 31))
SMALL_FORECAST = ForecastSettings(search=SMALL_SEARCH, publication=PLANNING_YEAR)


def demand_forecast_job(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = SMALL_FORECAST
) -> DataFrame:
    """Run the forecast job and read the published daily forecast per product from its CSV."""
    output_path = f"{create_scratch_folder(spark, 'forecast')}/published"
    orders_path, holidays_path = (
        dataset_path(data_dir, name) for name in ("order_lines", "holiday_dates")
    )
    run_forecast(spark, orders_path, output_path, holidays_path, settings)
    return read_csv(spark, output_path, schemas.FORECAST)


def forecast_correct_and_store_job(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = SMALL_FORECAST
) -> DataFrame:
    """Run the forecast, seasonal correction and load pipeline and return the target table."""
    table = Table(spark, create_scratch_schema(spark, "chain"), "adjusted_forecast")
    orders_path, holidays_path = (
        dataset_path(data_dir, name) for name in ("order_lines", "holiday_dates")
    )
    history_path = dataset_path(data_dir, "category_history")
    run_chain(spark, orders_path, history_path, table, holidays_path, settings)
    return table.read()


def refresh_forecast_job(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Refresh the stored forecast from the order export and feed using a saved model."""
    data = _build_model_data(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    model = train_model(data, params)
    model.save(model_dir)
    first_block = forecast_horizon(model, data).withColumn("block", lit(0))
    table = Table(spark, create_scratch_schema(spark, "refresh"), "forecast")
    table.create(schemas.BLOCK_FORECAST).append(first_block, clean=False)

    dataset_names = ("order_lines", "order_feed", "holiday_dates")
    orders_path, feed_path, holidays_path = (
        dataset_path(data_dir, name) for name in dataset_names
    )
    refresh_forecast(spark, model_dir, orders_path, feed_path, table, holidays_path)
    return table.read()


def train_demand_model(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Train one model across all products and return each demand row with its fitted value."""
    data = _build_model_data(spark, data_dir)
    model = train_model(data, params)
    predictions = model.predict(
        data.with_rows(data.observed).inputs(model.encodings).without_category()
    )
    return predictions.select("art", "date", "orders", "prediction")


def model_input_importance(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Return the trained model's feature importances to guide feature selection."""
    return train_model(_build_model_data(spark, data_dir), params).importances()


def early_stopping_curve(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Return the validation error per fold and boosting iteration, up to early stopping."""
    (trial,) = tuning.run_trials(_build_model_data(spark, data_dir), [params])
    return tuning.curve_report(spark, trial)


def tune_demand_model(
    spark: SparkSession, data_dir: str, search_space: tuning.SearchSpace = SMALL_SEARCH
) -> DataFrame:
    """Score three seeded hyperparameter trials with three-fold time series cross-validation."""
    trials = tuning.run_trials(_build_model_data(spark, data_dir), search_space.draw())
    return tuning.trial_report(spark, trials)


def predict_next_block(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Predict each product's demand for the next 31 days."""
    data = _build_model_data(spark, data_dir)
    return forecast_horizon(train_model(data, params), data)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Compare a model's 31-day predictions before and after a save/load round trip."""
    data = _build_model_data(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    model = train_model(data, params)
    model.save(model_dir)
    original_predictions, reloaded_predictions = (
        forecast_horizon(scoring_model, data).select(
            "art", "date", col("orders").alias(name)
        )
        for scoring_model, name in (
            (model, "prediction"),
            (DemandModel.load(spark, model_dir), "reloaded_prediction"),
        )
    )
    return original_predictions.join(reloaded_predictions, ["art", "date"])


def recursive_forecast(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Forecast 403 days per product, feeding each predicted block back in as observed demand."""
    return recursion.recursive_forecast(
        _build_model_data(spark, data_dir), params, RunFolder(spark)
    )


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 403-day recursive forecast with a simple, fixed baseline predictor."""
    series = future_horizon(spark, data_dir).withColumn(
        "category", lit(None).cast("string")
    )
    return recursion.baseline_forecast(series, RunFolder(spark)).drop("category")


def holdout_backtest(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Hold out the last 31 days and compare their forecast with actual demand and a baseline."""
    holidays = read_dataset(spark, data_dir, "holiday_dates")
    return accuracy.backtest(prepare_daily_demand(spark, data_dir), holidays, params)


def lagged_frames_backtest(
    spark: SparkSession, data_dir: str, params: Boosting = SMALL_MODEL
) -> DataFrame:
    """Run ``holdout_backtest`` with windows lagged 31 rows, so every forecast day has them."""
    holidays = read_dataset(spark, data_dir, "holiday_dates")
    spec = FeatureSpec(gap=HORIZON_DAYS)
    return accuracy.backtest(
        prepare_daily_demand(spark, data_dir), holidays, params, spec
    )


def _build_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    holidays = read_dataset(spark, data_dir, "holiday_dates")
    return ModelData.build(future_horizon(spark, data_dir), holidays)
