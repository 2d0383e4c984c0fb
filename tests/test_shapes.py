from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfcast.functions import dtw
from shelfcast.operators import similarity
from shelfcast.operators.clustering import cluster_curves
from shelfcast.operators.neighbours import approximate_neighbours
from shelfcast.operators.similarity import CurveSet
from shelfcast.queries import shapes
from tests import brute_force
from tests.brute_force import dtw_distance
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(params=[1024, 3])
def tile_size(request, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_CURVES", request.param)


def create_curve_set(spark, points: np.ndarray) -> CurveSet:
    rows = [(f"{index:05}", curve) for index, curve in enumerate(points.tolist())]
    return CurveSet.of(spark.createDataFrame(rows, "name STRING, curve ARRAY<DOUBLE>"))


def market_curves(data_dir: str) -> tuple[dict, list]:
    history = brute_force.read_dataset_rows(data_dir, "category_history")
    dates = [row["period"] for row in history if row["period"]]
    return (
        brute_force.build_monthly_curves(history, "category", "period", "sales", dates),
        dates,
    )


def product_curves(data_dir: str, dates: list | None = None) -> dict:
    lines = brute_force.read_dataset_rows(data_dir, "order_lines")
    dates = dates or [line["date"] for line in lines if line["date"]]
    curves = brute_force.build_monthly_curves(lines, "art", "date", "orders", dates)
    return {art: curve for art, curve in curves.items() if any(curve)}


def brute_force_neighbours(
    curves: dict, k: int, candidates: dict | None = None
) -> dict:
    neighbours = {}
    for name, curve in curves.items():
        others = candidates or {
            other: points for other, points in curves.items() if other != name
        }
        distances = {
            other: dtw_distance(curve, points) for other, points in others.items()
        }
        ranked = sorted(
            distances, key=lambda other: (round(distances[other], 6), other)
        )
        neighbours |= {
            (name, rank, n): distances[n] for rank, n in enumerate(ranked[:k], start=1)
        }
    return neighbours


def distances_by_key(df) -> dict:
    rows = collect_sorted_tuples(df)
    assert len(rows) == len({row[:-1] for row in rows})
    return {row[:-1]: row[-1] for row in rows}


def test_dtw_distance_is_zero_for_peak_shifted_within_band():
    peaks = np.eye(8)
    distances = dtw.distance_matrix(peaks[[2]], peaks[[2, 3, 4, 5]], band=2)
    assert distances.tolist() == [[0, 0, 0, pytest.approx(2**0.5)]]


def test_pairwise_category_distances_match_brute_force(spark, data_dir, tile_size):
    curves, _ = market_curves(data_dir)
    pairs = combinations(sorted(curves), 2)
    expected = {(a, b): dtw_distance(curves[a], curves[b]) for a, b in pairs}
    actual_df = shapes.category_dtw_distances(spark, data_dir)
    assert distances_by_key(actual_df) == pytest.approx(expected)


def test_nearest_categories(spark, data_dir, tile_size):
    expected = brute_force_neighbours(market_curves(data_dir)[0], 3)
    assert distances_by_key(
        shapes.nearest_categories(spark, data_dir)
    ) == pytest.approx(expected)


def test_nearest_category_of_each_product(spark, data_dir, tile_size):
    category_curves, dates = market_curves(data_dir)
    nearest = brute_force_neighbours(
        product_curves(data_dir, dates), 1, category_curves
    )
    expected = {
        (art, category): distance for (art, _, category), distance in nearest.items()
    }
    assert distances_by_key(
        shapes.sku_nearest_category(spark, data_dir)
    ) == pytest.approx(expected)


def test_sku_nearest_category_is_unchanged_without_broadcast(
    spark, odd_dir, tile_size, request
):
    broadcast_result_df = shapes.sku_nearest_category(spark, odd_dir)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(shapes.sku_nearest_category(spark, odd_dir), broadcast_result_df)


@pytest.mark.parametrize("count", [1, 2, 7, 257, 1000])
def test_approximate_neighbours_meet_accuracy_bound_across_input_sizes(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 24)).cumsum(axis=1)
    k = min(5, count - 1)
    kth_distances = np.sort(dtw.distance_matrix(points, points, band=2), axis=1)[:, k]
    rows = approximate_neighbours(create_curve_set(spark, points), 5).collect()
    assert len(rows) == count * k
    assert sum(
        row.distance <= 1.1 * kth_distances[int(row.name)] for row in rows
    ) >= 0.9 * len(rows)


def test_approx_similar_skus_is_exact_for_small_input(spark, data_dir):
    expected = brute_force_neighbours(product_curves(data_dir), 5)
    actual = distances_by_key(
        shapes.approx_similar_skus(spark, data_dir).drop("neighbour")
    )
    assert actual == pytest.approx(
        {key[:2]: distance for key, distance in expected.items()}
    )


def test_approximate_neighbours_meet_accuracy_bound_on_large_input_with_duplicates(
    spark,
):
    points = np.random.default_rng(0).normal(size=(4500, 24)).cumsum(axis=1)
    points[3000:] = points[0]
    exact_distances = dtw.distance_matrix(points[:400], points, band=2)
    kth_distances = np.sort(exact_distances, axis=1)[:, 5]

    actual = (
        approximate_neighbours(create_curve_set(spark, points), 5)
        .orderBy("name", "rank")
        .toPandas()
    )

    assert list(actual["rank"]) == [1, 2, 3, 4, 5] * 4500
    assert (actual.name != actual.neighbour).all()
    assert not actual.duplicated(["name", "neighbour"]).any()
    assert (np.diff(actual.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    assert (actual.distance[actual.name >= "03000"] == 0).all()
    sample = actual[: 5 * 400].astype({"name": int, "neighbour": int})
    np.testing.assert_allclose(
        sample.distance, exact_distances[sample.name, sample.neighbour]
    )
    assert (sample.distance <= 1.1 * kth_distances[sample.name]).mean() > 0.9


def test_cluster_assignments_and_medoids_are_locally_optimal(
    spark, data_dir, tile_size
):
    curves, _ = market_curves(data_dir)
    rows = shapes.category_clustering_job(spark, data_dir).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.medoid].append(row.category)
    assert sorted(row.category for row in rows) == sorted(curves) and len(clusters) == 6

    for row in rows:
        distances = {
            name: dtw_distance(curves[row.category], curves[name]) for name in clusters
        }
        assert (
            row.distance
            == pytest.approx(distances[row.medoid])
            == min(distances.values())
        )
    for medoid, members in clusters.items():
        totals = {
            a: sum(dtw_distance(curves[a], curves[b]) for b in members) for a in members
        }
        assert totals[medoid] <= min(totals.values()) + 1e-6


def test_clusters_and_silhouette_scores_are_valid_for_each_k(
    spark, data_dir, tile_size
):
    curves, _ = market_curves(data_dir)
    dist = {(a, b): dtw_distance(curves[a], curves[b]) for a in curves for b in curves}
    result = shapes.choose_cluster_count(spark, data_dir).toPandas()
    scores = {}
    for k, group in result.groupby("k"):
        clusters = group.groupby("medoid").category.agg(list).to_dict()
        assert sorted(group.category) == sorted(curves)
        assert len(clusters) == k or all(
            dist[pair] < 1e-9 for pair in zip(group.category, group.medoid)
        )
        for name, medoid, silhouette in zip(
            group.category, group.medoid, group.silhouette
        ):
            assert (
                dist[name, medoid]
                <= min(dist[name, other] for other in clusters) + 1e-6
            )
            totals = {
                m: sum(dist[name, other] for other in clusters[m]) for m in clusters
            }
            assert (
                totals[medoid]
                >= sum(dist[medoid, other] for other in clusters[medoid]) - 1e-6
            )
            if len(clusters[medoid]) == 1:
                assert silhouette == 0
                continue
            intra_dist = totals.pop(medoid) / (len(clusters[medoid]) - 1)
            inter_dist = min(total / len(clusters[m]) for m, total in totals.items())
            assert silhouette == pytest.approx(
                (inter_dist - intra_dist) / max(intra_dist, inter_dist), abs=1e-9
            )
        scores[k] = round(group.silhouette.mean(), 9)
        assert list(group.score) == pytest.approx([scores[k]] * len(group))
    assert list(scores) == list(range(2, 11))
    assert (result.is_best == (result.k == max(scores, key=scores.get))).all()


def test_cluster_profiles_match_min_mean_max_of_member_curves(spark, data_dir):
    curves = market_curves(data_dir)[0]
    curves_by_medoid = defaultdict(list)
    for row in shapes.category_clustering_job(spark, data_dir).collect():
        curves_by_medoid[row.medoid].append(curves[row.category])
    profiles = (
        shapes.category_cluster_profiles(spark, data_dir).orderBy("month").toPandas()
    )
    assert set(profiles.medoid) == set(curves_by_medoid)
    for medoid, profile in profiles.groupby("medoid"):
        member_curves = np.array(curves_by_medoid[medoid])
        assert set(profile.members) == {len(member_curves)}
        expected = [
            member_curves.min(axis=0),
            member_curves.mean(axis=0),
            member_curves.max(axis=0),
        ]
        np.testing.assert_allclose(
            profile[["lowest", "mean", "highest"]].T, expected, atol=1e-9
        )


def test_synthetic_clusters_are_recovered_regardless_of_row_order(spark):
    rng = np.random.default_rng(0)
    points = (
        np.tile(rng.normal(size=(4, 24)), (40, 1)) + rng.normal(size=(160, 24)) / 50
    )
    curves = create_curve_set(spark, points)
    clusters_df = cluster_curves(curves, clusters=4)
    assert {(int(row.name) - int(row.medoid)) % 4 for row in clusters_df.collect()} == {
        0
    }
    shuffled_curves = CurveSet.of(curves.rows.orderBy("curve").repartition(3))
    assert_same_rows(cluster_curves(shuffled_curves, clusters=4), clusters_df)


def test_duplicate_curves_reduce_cluster_count(spark):
    clusters_df = cluster_curves(create_curve_set(spark, np.tile(np.eye(2), (5, 1))))
    sizes = collect_sorted_tuples(clusters_df.groupBy("medoid", "distance").count())
    assert [row[1:] for row in sizes] == [(0, 5)] * 2


@pytest.mark.parametrize(
    "query",
    [
        shapes.category_dtw_distances,
        shapes.nearest_categories,
        shapes.category_clustering_job,
        shapes.category_cluster_profiles,
        shapes.choose_cluster_count,
        shapes.sku_nearest_category,
        shapes.approx_similar_skus,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
