"""Aggregates with map-side partial aggregation, so hot keys are reduced before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, sqrt, when

from shelfcast.functions.numeric import nan_to_null


def total(value: Column | str) -> Column:
    """Return the sum, treating null and NaN as zero."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def last_non_null(value_col: str, order_by: Column | str) -> Column:
    """Return the last non-null value of ``value_col``, ordered by ``order_by``."""
    sort_key = col(order_by) if isinstance(order_by, str) else order_by
    return max_by(value_col, when(col(value_col).isNotNull(), sort_key))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))
