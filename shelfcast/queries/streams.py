"""Streaming queries that process all available input and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators.plan_updates import PLAN_KEY
from shelfcast.queries.files import prepare_delivery_folders
from shelfcast.queries.tables import PLAN_COLUMNS
from shelfcast.sources.datasets import dataset_path, read_dataset, stream_parquet
from shelfcast.sources.parted_tables import PartedTable
from shelfcast.sources.tables import create_scratch_schema
from shelfcast.streaming import order_feed
from shelfcast.streaming.order_files import follow_order_files
from shelfcast.streaming.plan_updates import follow_plan_updates
from shelfcast.streaming.runs import StreamRun
from shelfcast.workspace import create_scratch_folder


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per product from a feed with late and duplicate order lines."""
    table = PartedTable(spark, create_scratch_schema(spark, "stream"), "daily_totals")
    order_feed.stream_daily_totals(
        _read_feed_stream(spark, data_dir), table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_cleaned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and smooth demand from the feed, updating each day as adjacent days arrive."""
    schema = create_scratch_schema(spark, "stream")
    feed = _read_feed_stream(spark, data_dir)
    totals_table, demand_table = (
        PartedTable(spark, schema, name) for name in ("daily_totals", "demand")
    )
    order_feed.follow_cleaned_demand(
        feed, totals_table, demand_table, _create_stream_run(spark)
    ).awaitTermination()
    return demand_table.read()


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's latest moving and exponential demand averages from the feed."""
    schema = create_scratch_schema(spark, "stream")
    feed = _read_feed_stream(spark, data_dir)
    totals_table = PartedTable(spark, schema, "daily_totals")
    levels_table = PartedTable(spark, schema, "levels", day=None)
    order_feed.stream_demand_levels(
        feed, totals_table, levels_table, _create_stream_run(spark)
    ).awaitTermination()
    return levels_table.read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per category and week against actual orders from the feed."""
    schema = create_scratch_schema(spark, "stream")
    feed = _read_feed_stream(spark, data_dir)
    pairs_table, weekly_error_table = (
        PartedTable(spark, schema, name, "week_start") for name in ("pairs", "weeks")
    )
    forecast = read_dataset(spark, data_dir, "sku_forecasts")
    order_feed.follow_forecast_error(
        feed, forecast, pairs_table, weekly_error_table, _create_stream_run(spark)
    ).awaitTermination()
    return weekly_error_table.read()


def stream_plan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of plan updates without letting older updates overwrite newer ones."""
    plans_table = PartedTable(
        spark, create_scratch_schema(spark, "stream"), "sku_plans"
    )
    plans_table.create(PLAN_COLUMNS, PLAN_KEY)
    plans_table.replace_parts(read_dataset(spark, data_dir, "sku_plans"))
    updates = stream_parquet(
        spark, dataset_path(data_dir, "plan_updates"), schemas.PLAN_UPDATES
    )
    follow_plan_updates(
        updates, plans_table, _create_stream_run(spark)
    ).awaitTermination()
    return plans_table.read()


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per product from a watched folder, loading each file exactly once."""
    input_dir, quarantine_dir = prepare_delivery_folders(spark, data_dir, "orders")
    table = PartedTable(spark, create_scratch_schema(spark, "stream"), "file_totals")
    follow_order_files(
        input_dir, table, quarantine_dir, _create_stream_run(spark)
    ).awaitTermination()
    return table.read().drop("last_batch")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, dataset_path(data_dir, "order_feed"), schemas.ORDER_FEED
    )


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_folder(spark, "progress"))
