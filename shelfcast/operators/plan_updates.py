"""Processing of the supply plan update log, where each update sets columns of one product and day.

An update lists its columns in ``set_columns`` and their values, by position, in ``set_values``.
For each row and column, the valid update with the highest ``update_id`` takes precedence.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    when,
)

from shelfcast import schemas
from shelfcast.functions.aggregates import last_non_null
from shelfcast.operators.loading import has_non_null_key
from shelfcast.operators.lookup import Lookup

PLAN_KEY = ("art", "date")
UPDATABLE_COLUMNS = ("orders", "stock", "price")


def update_validation_error(
    updatable_cols: Sequence[str] = UPDATABLE_COLUMNS,
) -> Column:
    """Return an update's validation error, or null if it is valid. Extra values are ignored."""
    names = col("set_columns")
    num_columns = array_size(names)
    non_null_values = array_compact(F.slice("set_values", 1, num_columns))
    return (
        when(coalesce(num_columns, lit(0)) == 0, "no_columns")
        .when(
            array_size(array_except(names, lit(list(updatable_cols)))) > 0,
            "unknown_column",
        )
        .when(array_size(array_distinct(names)) < num_columns, "repeated_column")
        .when(
            coalesce(array_size(non_null_values), lit(0)) < num_columns, "missing_value"
        )
    )


def invalid_calls(
    updates: DataFrame, updatable_cols: Sequence[str] = UPDATABLE_COLUMNS
) -> DataFrame:
    """Return the updates that are rejected as malformed, with the error in ``problem``."""
    return updates.withColumn(
        "problem", update_validation_error(updatable_cols)
    ).filter("problem IS NOT NULL")


def resolve_latest_values(
    updates: DataFrame, updatable_cols: Sequence[str] = UPDATABLE_COLUMNS
) -> DataFrame:
    """Return each column's latest value per key, or null if never set. Supports streaming input."""
    latest_values = [
        last_non_null(name, "update_id").alias(name) for name in updatable_cols
    ]
    return (
        _filter_valid_updates(_parse_updates(updates, updatable_cols))
        .groupBy(*PLAN_KEY)
        .agg(*latest_values)
    )


def classify_update_outcomes(
    updates: DataFrame,
    plans: DataFrame,
    updatable_cols: Sequence[str] = UPDATABLE_COLUMNS,
) -> DataFrame:
    """Classify each update as ``invalid``, ``no_match``, ``superseded`` or ``applied``.

    ``columns_kept`` counts the columns of an applied update that no later update overwrites.
    """
    updates = _parse_updates(updates, updatable_cols)
    last_ids = [
        F.max(when(col(name).isNotNull(), col("update_id"))).alias(f"last_{name}")
        for name in updatable_cols
    ]
    matched = (
        _filter_valid_updates(updates)
        .groupBy(*PLAN_KEY)
        .agg(*last_ids, lit(True).alias("matched"))
        .join(plans, list(PLAN_KEY), "semi")
    )
    latest_flags = [
        col("update_id").eqNullSafe(col(f"last_{name}")).cast("int")
        for name in updatable_cols
    ]
    outcome = (
        when(~col("is_valid"), "invalid")
        .when(col("matched").isNull(), "no_match")
        .when(col("columns_kept") == 0, "superseded")
        .otherwise("applied")
    )
    return (
        Lookup.computed(matched, PLAN_KEY)
        .attach(updates)
        .withColumn("columns_kept", reduce(add, latest_flags))
        .select("update_id", outcome.alias("outcome"), "columns_kept")
    )


def _parse_updates(updates: DataFrame, updatable_cols: Sequence[str]) -> DataFrame:
    """Parse each update into ``is_valid`` and one value per updatable column, null if not set."""
    values = [
        get("set_values", array_position("set_columns", name).cast("int") - 1).alias(
            name
        )
        for name in updatable_cols
    ]
    is_valid = update_validation_error(updatable_cols).isNull().alias("is_valid")
    conformed = schemas.conform_to_schema(updates, schemas.PLAN_UPDATES)
    return conformed.select("update_id", *PLAN_KEY, is_valid, *values)


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(col("is_valid") & has_non_null_key(PLAN_KEY))
