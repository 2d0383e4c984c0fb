"""Table maintenance queries. Each query runs on copies of the datasets in a new schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfcast import schemas
from shelfcast.operators import loading, plan_updates
from shelfcast.operators.plan_updates import PLAN_KEY
from shelfcast.plans import plan_maintenance
from shelfcast.session import create_small_df
from shelfcast.sources.database import Database, embedded_database
from shelfcast.sources.datasets import read_dataset
from shelfcast.sources.tables import (
    TableNotFoundError,
    Table,
    copy_as_table,
    list_tables,
    run_query,
    create_scratch_schema,
)
from shelfcast.workspace import create_scratch_folder

PLAN_COLUMNS = {
    "art": "STRING",
    "date": "DATE",
    "orders": "BIGINT",
    "stock": "BIGINT",
    "price": "DOUBLE",
    "note": "STRING",
}

_FORECAST_AGAINST_PLAN = """
WITH by_category AS (
    SELECT f.category, trunc(f.date, 'month') AS month, count(*) AS days,
           sum(f.orders) AS forecast, sum(p.orders) AS planned
    FROM IDENTIFIER(:sku_forecasts) f
    LEFT JOIN IDENTIFIER(:sku_plans) p ON p.art = f.art AND p.date = f.date
    WHERE f.date BETWEEN :first_day AND :last_day
    GROUP BY 1, 2
)
SELECT division, month, sum(days), sum(forecast), sum(planned)
FROM by_category LEFT JOIN IDENTIFIER(:category_catalog) USING (category)
GROUP BY division, month
"""


def stored_plans(
    spark: SparkSession, data_dir: str, key: tuple[str, ...] = ()
) -> Table:
    """Copy the supply plans, unchanged, into a new table."""
    table = Table(spark, create_scratch_schema(spark, "plans"), "sku_plans").create(
        PLAN_COLUMNS, key
    )
    table.append(read_dataset(spark, data_dir, "sku_plans"), clean=False)
    return table


def clean_upload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned uploads, to preview a spreadsheet before loading it."""
    return loading.clean_values(read_dataset(spark, data_dir, "plan_uploads"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans after cleaning all uploads and appending them by column name."""
    table = stored_plans(spark, data_dir)
    table.append(_read_uploads(spark, data_dir))
    return table.read()


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of planned quantities with the forecast, matching columns by position."""
    columns = {
        "forecast_date": "DATE",
        "quantity": "DOUBLE",
        "sku": "STRING",
        "niche": "STRING",
    }
    table = Table(spark, create_scratch_schema(spark, "plans"), "quantities").create(
        columns
    )
    plans = read_dataset(spark, data_dir, "sku_plans")
    table.replace(plans.select("date", "orders", "art", "note"), clean=False)
    table.replace(
        read_dataset(spark, data_dir, "sku_forecasts").select(*schemas.FORECAST.names)
    )
    return table.read()


def table_create_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that violate the plan table's primary key, each with its reason."""
    table = stored_plans(spark, data_dir, PLAN_KEY).create(PLAN_COLUMNS, PLAN_KEY)
    return plan_maintenance.validate_and_append_uploads(
        table, read_dataset(spark, data_dir, "plan_uploads")
    )


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans after upserting the latest upload for each product and date."""
    table = stored_plans(spark, data_dir, PLAN_KEY)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    plan_maintenance.merge_uploads(
        table, read_dataset(spark, data_dir, "plan_uploads"), quarantine_dir
    )
    return table.read()


def table_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans after applying the update log."""
    table = stored_plans(spark, data_dir, PLAN_KEY)
    report_dir = create_scratch_folder(spark, "invalid_calls")
    plan_maintenance.apply_update_log(
        table, read_dataset(spark, data_dir, "plan_updates"), report_dir
    )
    return table.read()


def table_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged update as invalid, unmatched, superseded or applied."""
    updates = read_dataset(spark, data_dir, "plan_updates")
    return plan_updates.classify_update_outcomes(
        updates, read_dataset(spark, data_dir, "sku_plans")
    )


def invalid_plan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed update with its validation error, to report back to the caller."""
    updates = read_dataset(spark, data_dir, "plan_updates")
    return plan_updates.invalid_calls(updates).select(
        "update_id", "art", "date", "problem"
    )


def table_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans after capping orders at the stock and zeroing the stock of capped rows."""
    table = stored_plans(spark, data_dir)
    table.update_where(
        expr("stock < orders"), {"orders": col("stock"), "stock": lit(0)}
    )
    return table.read()


def table_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans after deleting rows with zero stock or zero orders."""
    table = stored_plans(spark, data_dir)
    table.delete_where(expr("stock = 0 OR orders = 0"))
    return table.read()


def table_query(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Compare a year's forecast and plan by division and month, using SQL on catalog tables."""
    tables = _save_as_tables(
        spark, data_dir, "sku_forecasts", "sku_plans", "category_catalog"
    )
    query_params = {
        **{name: table.identifier for name, table in tables.items()},
        "first_day": datetime.date(year, 1, 1),
        "last_day": datetime.date(year, 12, 31),
    }
    column_names = [
        "division",
        "month",
        "forecast_rows",
        "forecast_orders",
        "planned_orders",
    ]
    return run_query(spark, _FORECAST_AGAINST_PLAN, query_params, column_names)


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the plan, forecast and upload tables in schema order."""
    tables = _save_as_tables(
        spark, data_dir, "sku_plans", "sku_forecasts", "plan_uploads"
    )
    columns = [
        (name, position, column)
        for name, table in tables.items()
        for position, column in enumerate(table.columns(), start=1)
    ]
    return create_small_df(
        spark, columns, "table_name STRING, position INT, column_name STRING"
    )


def table_list(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "sku",
    search_schemas: tuple[str, ...] = ("live", "archive"),
) -> DataFrame:
    """List the tables in ``search_schemas`` whose names start with ``prefix``."""
    datasets_by_label = {
        "live": ("sku_plans", "sku_forecasts", "plan_uploads"),
        "archive": ("sku_plans", "plan_uploads"),
        "scratch": ("sku_plans",),
    }
    labels = {create_scratch_schema(spark, label): label for label in datasets_by_label}
    for schema, label in labels.items():
        _save_as_tables(spark, data_dir, *datasets_by_label[label], schema=schema)
    matches = list_tables(
        spark, [schema for schema in labels if labels[schema] in search_schemas], prefix
    )
    rows = [(labels[schema], name) for schema, name in matches]
    return create_small_df(spark, rows, "schema_name STRING, table_name STRING")


def table_truncate_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table state after each step: load, truncate, append, drop, drop again."""
    table = Table(spark, create_scratch_schema(spark, "plans"), "sku_plans").create(
        PLAN_COLUMNS
    )
    actions = [
        (
            "load",
            lambda: table.append(
                read_dataset(spark, data_dir, "sku_plans"), clean=False
            ),
        ),
        ("truncate", table.truncate),
        ("append", lambda: table.append(_read_uploads(spark, data_dir))),
        ("drop", table.drop),
        ("drop", table.drop),
    ]
    states = []
    for step, (name, action) in enumerate(actions, start=1):
        try:
            action()
            succeeded = True
        except TableNotFoundError:
            succeeded = False
        exists = table.exists()
        shape = (table.read().count(), len(table.columns())) if exists else (None, None)
        states.append((step, name, succeeded, exists, *shape))
    return create_small_df(
        spark,
        states,
        "step INT, action STRING, succeeded BOOLEAN, table_exists BOOLEAN, row_count BIGINT,"
        " column_count INT",
    )


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    schema: str = "APP",
) -> DataFrame:
    """Read back a database table after appending uploads, overwriting with plans and re-appending.

    If ``database`` is omitted, an embedded database is used, which only works in local mode.
    """
    plans = read_dataset(spark, data_dir, "sku_plans").select(*PLAN_COLUMNS)
    uploads = _read_uploads(spark, data_dir)
    table = (
        (database or embedded_database(spark))
        .table(schema, "sku_plans")
        .create(plans.schema)
    )
    table.append(uploads)
    table.replace(plans)
    table.append(uploads)
    return table.read(split_by="date")


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "plan_uploads").drop("upload_id")


def _save_as_tables(
    spark: SparkSession, data_dir: str, *datasets: str, schema: str | None = None
) -> dict[str, Table]:
    schema = schema or create_scratch_schema(spark, "stored")
    return {
        name: copy_as_table(read_dataset(spark, data_dir, name), schema, name)
        for name in datasets
    }
