"""Seasonal forecast correction queries: end-to-end jobs and individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.functions.aggregates import last_non_null
from shelfcast.operators import seasonality
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.series import normalize_by_max
from shelfcast.plans.seasonal_job import CorrectionSettings, run_seasonal_correction
from shelfcast.sources.csv_files import CsvStyle, read_csv, write_csv
from shelfcast.sources.datasets import dataset_path, read_dataset
from shelfcast.workspace import checkpoint_df, create_scratch_folder


def seasonal_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each category's weekly seasonality to the forecast and read back the CSV output."""
    output_path = f"{create_scratch_folder(spark, 'seasonal')}/adjusted"
    history_path = dataset_path(data_dir, "category_history")
    forecast_path = dataset_path(data_dir, "sku_forecasts")
    run_seasonal_correction(spark, history_path, forecast_path, output_path)
    return read_csv(spark, output_path, schemas.ADJUSTED_FORECAST)


def correct_delivered_forecast_job(
    spark: SparkSession,
    data_dir: str,
    period: int = 14,
    history_days: str = "yyyy/MM/dd",
    forecast_days: str = "dd.MM.yyyy",
) -> DataFrame:
    """Run seasonal correction on delivered CSVs with custom date formats and product names."""
    root = create_scratch_folder(spark, "delivered")
    history_path, forecast_path, output_path = (
        f"{root}/{name}" for name in ("history", "forecast", "adjusted")
    )
    latest_name = last_non_null("nazvanie", "line_id").alias("nazvanie")
    product_names = (
        read_dataset(spark, data_dir, "order_lines").groupBy("art").agg(latest_name)
    )
    forecast_with_names = Lookup.computed(product_names, ["art"]).attach(
        _read_forecast(spark, data_dir)
    )
    # Gzip suits the names repeated on every row, and multiline CSV is not splittable anyway.
    write_csv(forecast_with_names, forecast_path, forecast_days, compression="gzip")
    write_csv(
        _read_history(spark, data_dir), history_path, history_days, compression="gzip"
    )

    csv_styles = {
        "history_csv": CsvStyle((history_days,)),
        "forecast_csv": CsvStyle((forecast_days,)),
    }
    run_seasonal_correction(
        spark,
        history_path,
        forecast_path,
        output_path,
        CorrectionSettings(period=period, **csv_styles),
    )
    *base_fields, day_of_week_field, adjusted_field = schemas.ADJUSTED_FORECAST
    return read_csv(
        spark,
        output_path,
        StructType(
            [
                *base_fields,
                forecast_with_names.schema["nazvanie"],
                day_of_week_field,
                adjusted_field,
            ]
        ),
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category appears in the market history, the forecast or both."""
    return seasonality.category_coverage(
        _read_history(spark, data_dir), _read_forecast(spark, data_dir)
    )


def category_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled, max-normalized daily market sales for categories spanning 7+ days."""
    series = seasonality.category_series(_read_history(spark, data_dir))
    return normalize_by_max(series, ["category"], "sales")


def category_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily market sales into trend, weekly factor and residual."""
    return seasonality.category_factors(_read_history(spark, data_dir))


def correctable_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast series long enough to correct whose category has market history."""
    rows = seasonality.correctable_rows(
        _read_forecast(spark, data_dir), _read_history(spark, data_dir)
    )
    return rows.select(
        "art", "date", "orders", "category", "max_orders", "orders_normalized"
    )


def deseasonalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product forecast's own weekly factor and its deseasonalized values."""
    return seasonality.deseasonalize(
        schemas.conform_to_schema(_read_forecast(spark, data_dir), schemas.ORDERS)
    )


def reference_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast row to category sales on the same calendar day of the reference year."""
    positive_sales = seasonality.category_totals(_read_history(spark, data_dir)).filter(
        "sales > 0"
    )
    forecast_dates = _read_forecast(spark, data_dir).select("art", "date", "category")
    joined = seasonality.look_up_same_day(forecast_dates, positive_sales, "sales")
    return joined.withColumnRenamed("sales", "reference_sales")


def seasonal_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the correction redistributes forecast volume across weekdays per category."""
    factors = seasonality.category_factors(_read_history(spark, data_dir))
    corrected = seasonality.correct_forecast(_read_forecast(spark, data_dir), factors)
    return seasonality.correction_impact(corrected)


def seasonal_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories and product forecasts skipped by the correction, with reasons."""
    history = _read_history(spark, data_dir)
    factors = checkpoint_df(seasonality.category_factors(history))
    corrected = seasonality.correct_forecast(_read_forecast(spark, data_dir), factors)
    return seasonality.skipped_series(corrected, factors, history)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "category_history")


def _read_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sku_forecasts")
