"""Numeric expressions that treat both null and NaN as missing values."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def is_positive(value: Column | str) -> Column:
    """Check ``value > 0``. False for null and for NaN, which Spark orders above every number."""
    return coalesce(nan_to_null(value) > 0, lit(False))


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    n_non_null = reduce(add, [value.isNotNull().cast("int") for value in values])
    return try_divide(
        reduce(add, [coalesce(value, lit(0.0)) for value in values]), n_non_null
    )
