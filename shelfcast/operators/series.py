"""General operations on daily time series.

All of them expect at most one row per key and day. This bounds each window partition by the number
of calendar days, regardless of how many raw lines a key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    last,
    lead,
    sequence,
    try_divide,
)


def forward_fill(
    value_col: Column | str, keys: Sequence[str], date_col: str = "date"
) -> Column:
    """Fill nulls with the previous non-null value in the series."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(value_col, ignorenulls=True).over(window)


def backward_fill(
    value_col: Column | str, keys: Sequence[str], date_col: str = "date"
) -> Column:
    """Fill nulls with the next non-null value in the series."""
    # A running frame in descending order is linear; an unbounded following frame is quadratic.
    desc_window = Window.partitionBy(*keys).orderBy(desc(date_col))
    return last(value_col, ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_missing_days(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    through: Column | None = None,
) -> DataFrame:
    """Fill date gaps by repeating the previous row, flagging the added rows as ``filled``.

    If ``through`` is given, the last row of each series is repeated up to that date.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    series_end = col(date_col) if through is None else greatest(through, col(date_col))
    return (
        series.withColumn("_successor", next_date)
        .withColumn("_until", coalesce(date_sub("_successor", 1), series_end))
        .withColumn("_day", explode(sequence(date_col, "_until")))
        .withColumns({date_col: col("_day"), "filled": col("_day") > col(date_col)})
        .drop("_successor", "_until", "_day")
    )


def drop_short_series(
    series: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Drop the series with fewer than ``min_rows`` rows."""
    with_length = series.withColumn(
        "_length", count("*").over(Window.partitionBy(*keys))
    )
    return with_length.filter(col("_length") >= min_rows).drop("_length")


def normalize_by_max(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the series maximum, ``max_<value_col>``, and the ratio ``<value_col>_normalized``."""
    max_col = f"max_{value_col}"
    with_max = series.withColumn(
        max_col, F.max(value_col).over(Window.partitionBy(*keys))
    )
    return with_max.withColumn(
        f"{value_col}_normalized", try_divide(value_col, max_col)
    )
