"""Refresh of a stored forecast from a saved model, which is much faster than retraining."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators import demand
from shelfcast.operators.model import DemandModel
from shelfcast.operators.model_data import ModelData
from shelfcast.operators.recursion import forecast_with_model
from shelfcast.plans.forecast_job import ForecastSettings
from shelfcast.sources.database import DatabaseTable
from shelfcast.sources.inputs import read_input, read_order_lines
from shelfcast.sources.tables import Table
from shelfcast.workspace import RunFolder


def refresh_forecast(
    spark: SparkSession,
    model_path: str,
    orders: str,
    feed: str,
    table: Table | DatabaseTable,
    holidays: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    work_dir: str | None = None,
) -> None:
    """Overwrite ``table`` with a forecast based on the combined order export and feed.

    ``model_path`` is the directory of a saved ``DemandModel``. No training is done, and the search
    and publication options in ``settings`` are ignored. See ``sources.inputs`` for how to specify
    the other inputs. The table is only updated once all blocks are predicted. Rerunning with the
    same ``work_dir`` resumes after the last completed block.
    """
    run = RunFolder(spark, work_dir)
    run.claim(
        dict(
            model=model_path,
            orders=orders,
            feed=feed,
            holidays=holidays,
            settings=settings,
        )
    )
    saved_model = DemandModel.load(spark, model_path)
    csv_style = settings.csv

    def build_clean_demand() -> DataFrame:
        export_totals = demand.daily_totals(read_order_lines(spark, orders, csv_style))
        feed_totals = demand.daily_totals(
            demand.deduplicate_feed_lines(
                read_input(spark, feed, schemas.ORDER_FEED, csv_style)
            )
        )
        return demand.clean_totals(
            demand.merge_daily_totals(export_totals, feed_totals),
            settings.spike_threshold,
        )

    holidays_df = (
        read_input(spark, holidays, schemas.HOLIDAYS, csv_style) if holidays else None
    )
    cleaned = run.table("demand", build_clean_demand, split_by="art")
    series = demand.add_horizon(
        demand.by_product(cleaned), demand.max_date_subquery(cleaned)
    )
    data = ModelData.build(series, holidays_df, settings.features, run)
    blocks = forecast_with_model(
        data, saved_model, run.child("blocks"), settings.blocks
    )
    table.create(schemas.BLOCK_FORECAST).replace(blocks, clean=False)
