"""Profiling of raw order lines: data quality issues that affect cleaning, and history coverage."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
)

from shelfcast import schemas
from shelfcast.functions.numeric import is_positive, nan_to_null
from shelfcast.operators.demand import (
    SPIKE_THRESHOLD,
    daily_totals,
    max_date_subquery,
    product_date_window,
    filter_valid_lines,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.workspace import checkpoint_df

_INVALID_VALUE_CONDITIONS = {
    "null_art": "art IS NULL",
    "null_date": "date IS NULL",
    "null_category": "category IS NULL",
    "missing_orders": "orders IS NULL",
    "negative_orders": "orders < 0",
    "unknown_category": "category IS NOT NULL AND listed IS NULL",
}
ISSUES = (*_INVALID_VALUE_CONDITIONS, "repeated_line", "before_first_sale", "late_line")

_REPORTED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def audit_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the lines and products affected by each of the ``ISSUES``.

    A line is repeated if it duplicates one with a lower ``line_id``, and late if a line for the
    same product has a lower ``line_id`` and a later date.
    """
    lines = schemas.conform_to_schema(lines, schemas.ORDER_LINES).withColumn(
        "orders", nan_to_null("orders")
    )
    timing_issues = checkpoint_df(_count_timing_issues(lines))
    issue_dfs = [
        _count_value_issues(lines, catalog),
        timing_issues,
        _count_late_lines_on_mixed_days(lines, timing_issues),
    ]
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), issue_dfs)
    per_product = counts.groupBy("art").agg(
        *[F.sum(issue).alias(issue) for issue in ISSUES]
    )
    issue_structs = [
        f"named_struct('issue', '{issue}', 'lines', coalesce(sum({issue}), 0L),"
        f" 'arts', count_if({issue} > 0 AND art IS NOT NULL))"
        for issue in ISSUES
    ]
    report = per_product.selectExpr(f"array({', '.join(issue_structs)}) AS report")
    return report.select(inline("report"))


def _count_value_issues(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count invalid values and duplicates for each group of identical lines."""
    line_counts = lines.groupBy("art", "date", "orders", "category").agg(
        count("*").alias("lines")
    )
    known_categories = catalog.select("category", lit(True).alias("listed")).distinct()
    counts = [
        f"if({condition}, lines, 0) AS {issue}"
        for issue, condition in _INVALID_VALUE_CONDITIONS.items()
    ]
    joined = Lookup.computed(known_categories, ["category"]).attach(line_counts)
    return joined.selectExpr("art", *counts, "lines - 1 AS repeated_line")


def _count_timing_issues(lines: DataFrame) -> DataFrame:
    """Count each product's lines before its first sale and on days where every line is late.

    A day with both on-time and late lines gets a separate row with its ``date`` and
    ``late_after``, the ``line_id`` above which its lines are late.
    """
    newest_first = Window.partitionBy("art").orderBy(desc("date"))
    all_days = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_days = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = {
        "first_sale": F.min(when(col("sold"), col("date"))).over(all_days),
        "late_after": F.min("first_id").over(later_days),
    }
    is_mixed = expr("first_id <= late_after AND last_id > late_after")
    mixed_day_keys = [
        when(is_mixed, col(name)).alias(name) for name in ("date", "late_after")
    ]
    return (
        filter_valid_lines(lines)
        .groupBy("art", "date")
        .agg(
            count("*").alias("lines"),
            F.max(is_positive("orders")).alias("sold"),
            F.min("line_id").alias("first_id"),
            F.max("line_id").alias("last_id"),
        )
        .withColumns(cutoffs)
        .groupBy("art", *mixed_day_keys)
        .agg(
            expr("sum(if(date >= first_sale, 0, lines))").alias("before_first_sale"),
            expr("sum(if(first_id > late_after, lines, 0))").alias("late_line"),
        )
    )


def _count_late_lines_on_mixed_days(
    lines: DataFrame, timing_issues: DataFrame
) -> DataFrame:
    """Count late lines on partially late days. Only these few days need a row-level check."""
    mixed_days = timing_issues.filter("date IS NOT NULL").select(
        "art", "date", "late_after"
    )
    candidates = Lookup.of(mixed_days, ["art", "date"]).attach(
        lines.select("art", "date", "line_id"), "inner"
    )
    return candidates.filter("line_id > late_after").select(
        "art", lit(1).alias("late_line")
    )


def profile_history(lines: DataFrame) -> DataFrame:
    """Return each product's date range, longest gap and number of days since its last activity."""
    valid_lines = filter_valid_lines(lines)
    gap = datediff("date", lag("date").over(product_date_window())) - 1
    history_stats = (
        daily_totals(lines)
        .withColumn("gap", coalesce(gap, lit(0)))
        .groupBy("art")
        .agg(
            F.min("date").alias("first_date"),
            F.min(when(col("sold"), col("date"))).alias("first_sale_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("idle_days", datediff(max_date_subquery(valid_lines), "last_date"))
    )
    category_counts = valid_lines.groupBy("art").agg(
        count_distinct("category").alias("categories")
    )
    return history_stats.join(category_counts, "art")


def compute_demand_quantiles(
    daily_demand: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return exact day and spike counts and approximate quantiles of daily totals per category."""
    probabilities = list(_REPORTED_QUANTILES.values())
    summary = daily_demand.groupBy("category").agg(
        count("*").alias("days"),
        count_if(col("orders") > threshold).alias("spike_days"),
        percentile_approx("orders", probabilities, round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(_REPORTED_QUANTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def count_active_products(lines: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count lines with sales and estimate their distinct products, per category and month."""
    return (
        filter_valid_lines(lines)
        .filter(is_positive("orders"))
        .groupBy("category", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            approx_count_distinct("art", relative_error).alias("active_skus"),
        )
    )
