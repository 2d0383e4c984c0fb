"""Maintain tables from a stream of order lines that may be late, out of order or duplicated.

Deduplication and daily aggregation use Spark's state store. Each micro-batch contains the full
updated totals for the affected days, so batch writes are idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    row_number,
    stddev_samp,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import accuracy, demand
from shelfcast.operators.feature_spec import EWM_ALPHAS
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.parted_tables import PartedTable, product_buckets
from shelfcast.streaming.runs import StreamRun
from shelfcast.workspace import checkpoint_df

_KEY = ["art", "date"]
_LEVEL_WINDOW_ROWS = 31


def stream_daily_totals(
    feed_df: DataFrame, table: PartedTable, run: StreamRun
) -> StreamingQuery:
    """Keep ``art, date, orders, category, lines`` current, untrimmed and unsmoothed."""
    totals_df = _running_totals(feed_df).drop("sold")
    table.create(totals_df.schema, _KEY)
    return run.start(totals_df, lambda batch_df, _: table.upsert(batch_df))


def follow_cleaned_demand(
    feed_df: DataFrame,
    totals_table: PartedTable,
    cleaned_table: PartedTable,
    run: StreamRun,
    threshold: float = demand.SPIKE_THRESHOLD,
) -> StreamingQuery:
    """Maintain trimmed daily demand in ``cleaned_table``, with ``total`` and smoothed ``orders``.

    A new order line can change a product's first sale date or a spike's neighbours, so every
    product in a batch is cleaned again from its raw daily history in ``totals_table``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        raw_df = _upsert_and_get_histories(batch_df, totals_table)
        cleaned_df = demand.clean_totals_incrementally(
            raw_df.withColumn("total", col("orders")), threshold
        )
        cleaned_table.upsert_changed(cleaned_df)

    stream_df = _running_totals(feed_df).select(*_KEY, "orders", "sold")
    totals_table.create(stream_df.schema, _KEY, product_buckets(totals_table.spark))
    columns = {"art": "STRING", "date": "DATE", "total": "DOUBLE", "orders": "DOUBLE"}
    cleaned_table.create(columns, _KEY, totals_table.buckets)
    return run.start(stream_df, process_batch)


def stream_demand_levels(
    feed_df: DataFrame,
    totals_table: PartedTable,
    levels_table: PartedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain per-product demand levels in the undated ``levels_table`` from raw daily totals."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        levels_table.upsert(
            compute_demand_levels(_upsert_and_get_histories(batch_df, totals_table))
        )

    stream_df = _running_totals(feed_df).select(*_KEY, "orders")
    totals_table.create(stream_df.schema, _KEY, product_buckets(totals_table.spark))
    levels_table.create(
        compute_demand_levels(totals_table.read()).schema, ["art"], totals_table.buckets
    )
    return run.start(stream_df, process_batch)


def compute_demand_levels(daily_df: DataFrame) -> DataFrame:
    """Compute demand statistics per product.

    The mean and standard deviation cover the latest 31 daily rows. The exponentially weighted
    mean covers the full history.
    """
    age = row_number().over(Window.partitionBy("art").orderBy(desc("date"))) - 1
    recent_orders = when(col("age") < _LEVEL_WINDOW_ROWS, col("orders"))
    has_full_window = count("*") >= _LEVEL_WINDOW_ROWS
    weight = F.pow(1 - EWM_ALPHAS["alpha_0_01"], "age")
    return (
        daily_df.withColumn("age", age)
        .groupBy("art")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            when(has_full_window, avg(recent_orders)).alias(
                f"mean_{_LEVEL_WINDOW_ROWS}"
            ),
            when(has_full_window, stddev_samp(recent_orders)).alias(
                f"std_{_LEVEL_WINDOW_ROWS}"
            ),
            (F.sum(weight * col("orders")) / F.sum(weight)).alias("ewm_alpha_0_01"),
        )
    )


def follow_forecast_error(
    feed_df: DataFrame,
    forecast_df: DataFrame,
    daily_table: PartedTable,
    weekly_table: PartedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain ``accuracy.weekly_accuracy`` for a static forecast in ``weekly_table``.

    ``daily_table`` stores each day's forecast and actual total. Both tables must be partitioned by
    ``week_start``, so that the monthly partitions affected by a batch contain complete weeks.
    """

    def join_with_forecast(
        actuals_df: DataFrame, predictions_df: DataFrame
    ) -> DataFrame:
        joined_df = accuracy.pair_with_actuals(predictions_df, actuals_df)
        return joined_df.withColumn("week_start", trunc("date", "week"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint_df(batch_df)
        min_date, max_date = batch_df.agg(F.min("date"), F.max("date")).first()
        updates_df = checkpoint_df(
            join_with_forecast(
                batch_df, forecast_df.filter(col("date").between(min_date, max_date))
            )
        )
        daily_table.upsert(updates_df)
        affected_df = daily_table.read(daily_table.parts_of(updates_df))
        weekly_table.replace_parts(accuracy.weekly_accuracy(affected_df))

    daily_table.create(join_with_forecast(forecast_df, forecast_df).schema, _KEY)
    weekly_table.create(
        accuracy.weekly_accuracy(daily_table.read()).schema, ["category", "week_start"]
    )
    return run.start(_running_totals(feed_df).select(*_KEY, "orders"), process_batch)


def _running_totals(feed_df: DataFrame) -> DataFrame:
    return demand.daily_totals(demand.deduplicate_feed_lines(feed_df))


def _upsert_and_get_histories(
    batch_df: DataFrame, totals_table: PartedTable
) -> DataFrame:
    """Upsert daily totals and return the full history of the affected products.

    The ``since`` column holds each product's earliest changed date.
    """
    batch_df = checkpoint_df(batch_df)
    totals_table.upsert(batch_df)
    products = Lookup.computed(
        batch_df.groupBy("art").agg(F.min("date").alias("since")), ["art"]
    )
    return products.attach(
        totals_table.read(totals_table.histories_of(products.rows)), "inner"
    )
