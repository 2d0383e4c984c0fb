"""Queries that clean and profile order lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, profiling
from shelfcast.sources.datasets import read_dataset


def prepare_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summed and smoothed demand per product and day, starting at the first sale."""
    return demand.prepare_demand(read_dataset(spark, data_dir, "order_lines"))


def trim_before_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines before each product's first sale to keep pre-launch zeros out of training."""
    return demand.drop_lines_before_first_sale(
        read_dataset(spark, data_dir, "order_lines")
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsmoothed totals per product and day, with the day's last category and line count."""
    return demand.aggregate_daily_demand(read_dataset(spark, data_dir, "order_lines"))


def spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that cleaning treats as spikes, with neighbouring and replacement values."""
    return demand.find_spikes(daily_rollup(spark, data_dir))


def future_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend demand by the 31-day forecast horizon, forward-filling categories."""
    return demand.demand_with_horizon(read_dataset(spark, data_dir, "order_lines"))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null categories in daily demand from the product's other days, for category reports."""
    return demand.fill_categories(prepare_daily_demand(spark, data_dir))


def densify_sku_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and day since its first sale, so that lags are in days."""
    lines = read_dataset(spark, data_dir, "order_lines")
    return demand.fill_idle_days(
        demand.aggregate_daily_demand(lines), demand.last_demand_date(lines)
    )


def order_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that will be dropped or treated as zero, or may distort demand, by issue."""
    return profiling.audit_lines(
        read_dataset(spark, data_dir, "order_lines"),
        read_dataset(spark, data_dir, "category_catalog"),
    )


def sku_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length, completeness and recency of each product's history."""
    return profiling.profile_history(read_dataset(spark, data_dir, "order_lines"))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily totals per category, to help evaluate the spike threshold."""
    return profiling.compute_demand_quantiles(daily_rollup(spark, data_dir))


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per category and month."""
    return profiling.count_active_products(read_dataset(spark, data_dir, "order_lines"))
