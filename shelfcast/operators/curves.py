"""Monthly demand curves, standardised so that they can be compared by shape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    map_from_entries,
    sequence,
    struct,
    trunc,
    var_pop,
    when,
    zeroifnull,
)

from shelfcast.functions.aggregates import total

# A standard deviation below this fraction of the mean is treated as floating-point error.
_FLATNESS_TOLERANCE = 1e-12


def month_axis(df: DataFrame, date_col: str) -> Column:
    """Return the first day of every month in the date range of ``df``, as a scalar subquery."""
    first_month = trunc(F.min(date_col), "month")
    last_month = trunc(F.max(date_col), "month")
    return df.agg(sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))).scalar()


def monthly_curves(
    df: DataFrame, key: str, date_col: str, value_col: str, months: Column
) -> DataFrame:
    """Return one row per key with its ``name``, ``months``, monthly ``totals`` and ``curve``.

    The curve has mean 0 and population standard deviation 1. If the totals are constant,
    ``is_flat`` is set and the curve is all zeros. Months without rows count as 0, and months
    outside ``months`` are ignored.
    """
    total_in_range = when(array_contains(months, col("month")), col("total"))
    curves = (
        df.filter(col(key).isNotNull() & col(date_col).isNotNull())
        .groupBy(col(key).alias("name"), trunc(date_col, "month").alias("month"))
        .agg(total(value_col).alias("total"))
        .withColumn("total", total_in_range)
        .groupBy("name")
        .agg(
            map_from_entries(collect_list(struct("month", "total"))).alias("by_month"),
            count("total").alias("active_months"),
            zeroifnull(avg("total")).alias("active_mean"),
            zeroifnull(var_pop("total")).alias("active_variance"),
        )
        .withColumn("months", months)
    )
    # Missing months are 0, so the overall mean and variance follow from those of the active months.
    column_exprs = {
        "share": "active_months / size(months)",
        "mean": "share * active_mean",
        "deviation": "sqrt(share * (active_variance + (1 - share) * active_mean * active_mean))",
        "is_flat": f"deviation <= {_FLATNESS_TOLERANCE}D * abs(mean)",
        "totals": "transform(months, month -> coalesce(try_element_at(by_month, month), 0D))",
        "curve": "transform(totals, y -> if(is_flat, 0D, (y - mean) / deviation))",
    }
    for name, sql in column_exprs.items():
        curves = curves.withColumn(name, expr(sql))
    return curves.select("name", "months", "totals", "curve", "is_flat")


def category_curves(history: DataFrame) -> DataFrame:
    """Return the monthly market sales curve of each category."""
    return monthly_curves(
        history, "category", "period", "sales", month_axis(history, "period")
    )


def product_curves(lines: DataFrame, months: Column) -> DataFrame:
    """Return each product's raw order curve over the given months, excluding flat curves."""
    return monthly_curves(lines, "art", "date", "orders", months).filter("NOT is_flat")


def curve_points(curves: DataFrame) -> DataFrame:
    """Explode each curve into one row per month: ``name, month, total, standardized``."""
    points = inline(arrays_zip("months", "totals", "curve"))
    return curves.select("name", points).toDF("name", "month", "total", "standardized")
