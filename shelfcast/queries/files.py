"""CSV ingestion and export queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from shelfcast import schemas
from shelfcast.operators import publishing
from shelfcast.plans.export import SORTED_ORDERS_SCHEMA, export_sorted
from shelfcast.queries.forecasting import PLANNING_YEAR
from shelfcast.sources import deliveries
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.datasets import read_dataset
from shelfcast.workspace import create_scratch_folder

DELIVERED_DAY_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file, reporting the reason and record for any failure."""
    return deliveries.validate_contents(read_dataset(spark, data_dir, "csv_files"))


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and normalized column names of each delivered file."""
    return deliveries.header_columns(read_dataset(spark, data_dir, "csv_files"))


def parse_file_dates(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = DELIVERED_DAY_FORMATS,
) -> DataFrame:
    """Parse each record's date with the first matching format to identify unparseable dates."""
    return deliveries.parse_record_dates(
        read_dataset(spark, data_dir, "csv_files"), date_formats
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from all valid order files, numbered in file order."""
    return _ingest(spark, data_dir, "orders")


def ingest_seasonal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from all valid history and forecast files into a common schema."""
    history, forecast = (
        _ingest(spark, data_dir, kind)
        .withColumn("kind", lit(kind))
        .withColumnsRenamed(renames)
        for kind, renames in (
            ("history", {"period": "date", "sales": "amount"}),
            ("forecast", {"orders": "amount"}),
        )
    )
    combined = forecast.unionByName(history, allowMissingColumns=True)
    return combined.select(
        "file_id", "record_no", "kind", "date", "amount", "art", "category"
    )


def export_sorted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines to CSV, sorted by product and date, and read them back."""
    output_path = f"{create_scratch_folder(spark, 'export')}/orders"
    export_sorted(read_dataset(spark, data_dir, "order_lines"), output_path)
    return read_csv(spark, output_path, SORTED_ORDERS_SCHEMA)


def publish_forecast(
    spark: SparkSession,
    data_dir: str,
    publication: publishing.Publication = PLANNING_YEAR,
) -> DataFrame:
    """Uplift, date-shift and filter predictions to the planning year, then read back the CSV."""
    predictions = read_dataset(spark, data_dir, "sku_forecasts")
    last_observed_date = date_sub(publishing.first_date_of(predictions), 1)
    output_path = f"{create_scratch_folder(spark, 'publish')}/forecast"
    write_csv(
        publishing.publish(predictions, last_observed_date, publication), output_path
    )
    return read_csv(spark, output_path, schemas.FORECAST)


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten forecast rows, ordered by date and product."""
    forecast = read_dataset(spark, data_dir, "sku_forecasts")
    return publishing.preview(schemas.conform_to_schema(forecast, schemas.FORECAST))


def prepare_delivery_folders(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[str, str]:
    """Unpack the archived files of one kind and return the input and quarantine folder paths."""
    root = create_scratch_folder(spark, "deliveries")
    archived_files = read_dataset(spark, data_dir, "csv_files").filter(
        col("kind") == kind
    )
    deliveries.unpack_contents(archived_files, f"{root}/{kind}")
    return f"{root}/{kind}", f"{root}/quarantine"


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    input_dir, quarantine_dir = prepare_delivery_folders(spark, data_dir, kind)
    records = deliveries.ingest_folder(spark, input_dir, kind, quarantine_dir)
    return records.select(
        deliveries.unpacked_file_id(),
        "record_no",
        *deliveries.SCHEMAS_BY_KIND[kind].names,
    )
