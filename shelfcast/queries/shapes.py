"""Similarity and clustering queries over monthly category and product demand curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import curves
from shelfcast.operators.clustering import (
    cluster_curves,
    cluster_profiles,
    compare_cluster_counts,
)
from shelfcast.operators.neighbours import approximate_neighbours
from shelfcast.operators.similarity import (
    CurveSet,
    match_nearest_curve,
    compute_pairwise_distances,
    find_nearest_neighbours,
)
from shelfcast.sources.datasets import read_dataset
from shelfcast.workspace import checkpoint_df


def category_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardized monthly market sales for each category."""
    monthly_curves = curves.category_curves(
        read_dataset(spark, data_dir, "category_history")
    )
    return curves.curve_points(monthly_curves).toDF(
        "category", "month", "sales", "standardized"
    )


def category_dtw_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise DTW distances between category curves with a two-month warping window."""
    return compute_pairwise_distances(_load_category_curves(spark, data_dir)).toDF(
        "category_a", "category_b", "distance"
    )


def nearest_categories(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each category's ``count`` nearest neighbours by curve distance."""
    return find_nearest_neighbours(
        _load_category_curves(spark, data_dir), count
    ).withColumnRenamed("name", "category")


def category_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories into six clusters by curve similarity, each labelled by its medoid."""
    return cluster_curves(_load_category_curves(spark, data_dir)).withColumnRenamed(
        "name", "category"
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Score each category's cluster fit for every candidate cluster count and flag the best."""
    scores = compare_cluster_counts(_load_category_curves(spark, data_dir), counts)
    return scores.withColumnRenamed("name", "category")


def category_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category cluster's monthly demand profile, which shows its seasonality."""
    history = read_dataset(spark, data_dir, "category_history")
    monthly_curves = checkpoint_df(curves.category_curves(history))
    return cluster_profiles(
        curves.curve_points(monthly_curves), cluster_curves(CurveSet.of(monthly_curves))
    )


def sku_nearest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each product to the nearest market category curve, ignoring its assigned category."""
    months = curves.month_axis(
        read_dataset(spark, data_dir, "category_history"), "period"
    )
    product_curves = curves.product_curves(
        read_dataset(spark, data_dir, "order_lines"), months
    )
    return match_nearest_curve(
        product_curves, _load_category_curves(spark, data_dir)
    ).toDF("art", "category", "distance")


def approx_similar_skus(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each product curve's approximate nearest neighbours without comparing all pairs."""
    order_lines = read_dataset(spark, data_dir, "order_lines")
    product_curves = CurveSet.of(
        curves.product_curves(order_lines, curves.month_axis(order_lines, "date"))
    )
    return approximate_neighbours(product_curves, count).withColumnRenamed(
        "name", "art"
    )


def _load_category_curves(spark: SparkSession, data_dir: str) -> CurveSet:
    return CurveSet.of(
        curves.category_curves(read_dataset(spark, data_dir, "category_history"))
    )
