"""Aggregate and clean raw order lines into one demand value per product and day.

Raw lines are always summed per day first to limit skew. Map-side aggregation reduces a high-volume
product to one row per day before the data is partitioned by product.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_add,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfcast import schemas
from shelfcast.functions.aggregates import last_non_null, total
from shelfcast.functions.batches import without_repeats
from shelfcast.functions.numeric import is_positive, nan_to_null, row_mean
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.series import backward_fill, fill_missing_days, forward_fill
from shelfcast.session import task_count

# A day with more orders than this is a spike.
SPIKE_THRESHOLD = 40.0
# Length of the forecast horizon in days.
HORIZON_DAYS = 31

# Row offsets of the neighbours whose mean replaces a spike.
_NEIGHBOUR_OFFSETS = {"lag_2": -2, "lag_1": -1, "lead_1": 1, "lead_2": 2}


def product_date_window() -> WindowSpec:
    return Window.partitionBy("art").orderBy("date")


def by_product(days: DataFrame) -> DataFrame:
    """Repartition by product for later windows and joins. Expects at most one row per product-day."""
    return days.repartition(task_count(days.sparkSession), "art")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Validate the order line schema and drop lines with a null product or date.

    ``line_id`` may be of any orderable type; a higher value marks a later line.
    """
    conformed_df = schemas.conform_to_schema(lines, schemas.ORDERS, keep=("line_id",))
    return conformed_df.filter("art IS NOT NULL AND date IS NOT NULL")


def deduplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Return the valid, deduplicated lines of an order feed, renaming ``feed_id`` to ``line_id``.

    Streams use no watermark, so duplicates are dropped however late they arrive.
    """
    lines = schemas.conform_to_schema(feed, schemas.ORDER_FEED).withColumnRenamed(
        "feed_id", "line_id"
    )
    valid_df = filter_valid_lines(lines)
    if valid_df.isStreaming:
        # Deduplicate map-side first: unlike a batch query, a stream would shuffle every duplicate.
        valid_df = valid_df.mapInArrow(
            partial(without_repeats, key="line_id"), valid_df.schema
        )
    return valid_df.dropDuplicates(["line_id"])


def drop_lines_before_first_sale(lines: DataFrame) -> DataFrame:
    """Drop each product's lines from before the day of its first sale."""
    valid_df = filter_valid_lines(lines).withColumn("orders", nan_to_null("orders"))
    first_sales = (
        valid_df.filter("orders > 0")
        .groupBy("art")
        .agg(F.min("date").alias("first_sale"))
    )
    joined_df = Lookup.computed(first_sales, ["art"]).attach(valid_df, "inner")
    return joined_df.filter("date >= first_sale").select(*schemas.ORDER_LINES.names)


def daily_totals(lines: DataFrame) -> DataFrame:
    """Sum lines per product and day, with the day's last category and a flag for any sale."""
    return (
        filter_valid_lines(lines)
        .groupBy("art", "date")
        .agg(
            total("orders").alias("orders"),
            last_non_null("category", "line_id").alias("category"),
            count("*").alias("lines"),
            F.max(is_positive("orders")).alias("sold"),
        )
    )


def merge_daily_totals(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Merge the ``daily_totals`` of two sources, treating all lines of the second as more recent."""
    combined_df = earlier_df.withColumn("arrival", lit(0)).union(
        later_df.withColumn("arrival", lit(1))
    )
    return (
        by_product(combined_df)
        .groupBy("art", "date")
        .agg(
            F.sum("orders").alias("orders"),
            last_non_null("category", "arrival").alias("category"),
            F.max("sold").alias("sold"),
        )
    )


def drop_days_before_first_sale(totals: DataFrame) -> DataFrame:
    """Drop each product's daily totals from before its first sale."""
    has_sold = F.max("sold").over(
        product_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return by_product(totals).withColumn("sold", has_sold).filter("sold").drop("sold")


def aggregate_daily_demand(lines: DataFrame) -> DataFrame:
    """Return daily totals from each product's first sale onwards, without smoothing spikes."""
    return drop_days_before_first_sale(daily_totals(lines))


def with_neighbours(days: DataFrame) -> DataFrame:
    """Add the totals of the two preceding and two following rows, and their mean as ``smoothed``."""
    window = product_date_window()
    neighbour_cols = {
        name: lead("orders", offset).over(window)
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    }
    mean = row_mean(*map(col, _NEIGHBOUR_OFFSETS))
    return days.withColumns(neighbour_cols).withColumn(
        "smoothed", coalesce(mean, "orders")
    )


def find_spikes(days: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return the days above the threshold, with their neighbours and smoothed value."""
    spikes = with_neighbours(days).filter(col("orders") > threshold)
    return spikes.select("art", "date", "orders", *_NEIGHBOUR_OFFSETS, "smoothed")


def smooth_spikes(days: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Replace each total above the threshold with the mean of its unsmoothed neighbours."""
    orders = when(col("orders") > threshold, col("smoothed")).otherwise(col("orders"))
    return with_neighbours(days).withColumn("orders", orders).select(*days.columns)


def clean_totals(totals: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Turn ``daily_totals`` into demand: ``art, date, orders, category``."""
    return smooth_spikes(drop_days_before_first_sale(totals), threshold).select(
        *schemas.ORDERS.names
    )


def clean_totals_incrementally(
    totals: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Trim and smooth totals, returning only the rows that new lines may have affected.

    The column ``since`` holds the date of each product's earliest new line. The rows just before
    that date are included too, as they may be spikes with a new neighbour.
    """
    last_neighbour_date = lead("date", max(_NEIGHBOUR_OFFSETS.values())).over(
        product_date_window()
    )
    days = drop_days_before_first_sale(totals).withColumn(
        "_last_neighbour", last_neighbour_date
    )
    is_affected = expr("_last_neighbour IS NULL OR _last_neighbour >= since")
    return (
        smooth_spikes(days, threshold)
        .filter(is_affected)
        .drop("_last_neighbour", "since")
    )


def prepare_demand(lines: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Sum order lines into daily demand, drop days before the first sale and smooth spikes."""
    return clean_totals(daily_totals(lines), threshold)


def max_date_subquery(days: DataFrame) -> Column:
    """Return the latest ``date`` as a scalar subquery."""
    return days.agg(F.max("date")).scalar()


def last_demand_date(lines: DataFrame) -> Column:
    """Return the last date of ``prepare_demand(lines)``, shuffling only one row per product."""
    products = (
        filter_valid_lines(lines)
        .groupBy("art")
        .agg(F.max("date").alias("date"), F.max(is_positive("orders")).alias("sold"))
    )
    return max_date_subquery(products.filter("sold"))


def forward_fill_categories(demand: DataFrame) -> DataFrame:
    """Forward-fill null categories within each product."""
    return demand.withColumn("category", forward_fill("category", ["art"]))


def add_horizon(
    demand: DataFrame, last_date: Column, days: int = HORIZON_DAYS
) -> DataFrame:
    """Append ``days`` rows after ``last_date`` per product, with null orders and ``is_future`` set.

    Categories are forward-filled. The new rows are exploded from each product's last row, which
    preserves the partitioning by product.
    """
    is_last = lead("date").over(product_date_window()).isNull()
    future_dates = sequence(date_add("_last_date", 1), date_add("_last_date", days))
    dates = when(col("_is_last"), concat(array("date"), future_dates)).otherwise(
        array("date")
    )
    is_future = col("_step") > 0
    return (
        forward_fill_categories(demand)
        .withColumn("_is_last", is_last)
        .withColumn("_last_date", last_date.cast("date"))
        .select("art", "orders", "category", posexplode(dates).alias("_step", "date"))
        .select(
            "art",
            "date",
            when(~is_future, col("orders")).alias("orders"),
            "category",
            is_future.alias("is_future"),
        )
    )


def demand_with_horizon(lines: DataFrame) -> DataFrame:
    """Prepare demand from order lines and append the forecast horizon."""
    return add_horizon(prepare_demand(lines), last_demand_date(lines))


def fill_idle_days(days: DataFrame, last_date: Column) -> DataFrame:
    """Fill each product's missing dates through ``last_date`` with zero orders."""
    filled_df = fill_missing_days(
        days.select("art", "date", "orders"), ["art"], through=last_date
    )
    return filled_df.withColumn(
        "orders", when(col("filled"), 0.0).otherwise(col("orders"))
    )


def fill_categories(demand: DataFrame) -> DataFrame:
    """Forward-fill null categories within each product, then backward-fill any that remain."""
    filled_category = coalesce(
        forward_fill("category", ["art"]), backward_fill("category", ["art"])
    )
    return demand.withColumn("category", filled_category)
