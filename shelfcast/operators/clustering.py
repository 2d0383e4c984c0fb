"""K-medoids clustering of curves by shape, using dynamic time warping (DTW) distance."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.operators.similarity import (
    DTW_BAND,
    CurveSet,
    compare_tiles,
    distances_to,
)
from shelfcast.workspace import checkpoint_df

CLUSTERS = 6

# A medoid is replaced only by a member whose total distance is lower by more than this.
_MIN_IMPROVEMENT = 1e-7
_SAME_CURVE_TOLERANCE = 1e-9
# A curve this close to both its own and another cluster gets a silhouette of 0.
_ZERO_DISTANCE_TOLERANCE = 1e-6

Medoids = dict[str, list[float]]


def cluster_curves(
    curves: CurveSet, clusters: int = CLUSTERS, band: int = DTW_BAND
) -> DataFrame:
    """Return ``name, medoid, distance``: each curve's medoid and its distance to that medoid.

    Assignment and medoid updates alternate until convergence. Fewer clusters than requested are
    returned only if every curve coincides with its medoid. Row order does not affect the result.
    """
    return _fit_k_medoids(curves, [clusters], band).select("name", "medoid", "distance")


def compare_cluster_counts(
    curves: CurveSet, k_values: Sequence[int], band: int = DTW_BAND
) -> DataFrame:
    """Cluster once for each ``k``. Returns ``k, name, medoid, silhouette, score, is_best``.

    The silhouette (Rousseeuw 1987) compares a curve's mean intra-cluster distance with its mean
    distance to the nearest other cluster. It is 0 for a singleton or if there is only one cluster.
    ``score`` is the mean silhouette per ``k``. The best ``k`` is the smallest with the top score.
    """
    members = CurveSet(
        checkpoint_df(_fit_k_medoids(curves, k_values, band).drop("distance")),
        curves.count,
    )
    silhouettes = checkpoint_df(_compute_silhouettes(members, band))
    score = avg(col("silhouette").cast("decimal(14, 12)")).cast("double").alias("score")
    scores = checkpoint_df(silhouettes.groupBy("k").agg(score))
    best_k = scores.agg(min_by("k", struct(-col("score"), "k"))).first()[0]
    return silhouettes.join(broadcast(scores), "k").withColumn(
        "is_best", col("k") == best_k
    )


def cluster_profiles(points: DataFrame, clusters: DataFrame) -> DataFrame:
    """Aggregate ``members``, ``sales`` and the min, mean and max curve value by cluster and month.

    ``points`` is the output of ``curves.curve_points`` for the curves assigned in ``clusters``.
    """
    return (
        points.join(clusters, "name")
        .groupBy("medoid", "month")
        .agg(
            count("*").alias("members"),
            F.sum("total").alias("sales"),
            F.min("standardized").alias("lowest"),
            avg("standardized").alias("mean"),
            F.max("standardized").alias("highest"),
        )
    )


def _fit_k_medoids(curves: CurveSet, k_values: Sequence[int], band: int) -> DataFrame:
    """Fit every ``k`` in shared passes over the data; see ``_assign_to_medoids`` for the output."""
    if not curves.count:
        return curves.rows.selectExpr(
            "0 AS k", "name", "curve", "name AS medoid", "0D AS distance"
        )
    seeds = _init_medoids(curves, max(k_values), band)
    unconverged = solutions = {k: dict(islice(seeds.items(), k)) for k in k_values}
    while unconverged:
        members = CurveSet(
            _assign_to_medoids(curves, unconverged, band).drop("distance"), curves.count
        )
        updated = _update_medoids(members, band)
        unconverged = {
            k: medoids
            for k, medoids in updated.items()
            if medoids.keys() != solutions[k].keys()
        }
        solutions |= unconverged
    return _assign_to_medoids(curves, solutions, band)


def _assign_to_medoids(
    curves: CurveSet, solutions: dict[int, Medoids], band: int
) -> DataFrame:
    """Find each curve's nearest ``medoid`` and ``distance`` per ``k``. A medoid maps to itself."""
    centres = {
        name: curve for medoids in solutions.values() for name, curve in medoids.items()
    }
    distances = map_from_arrays(
        lit([*centres]), distances_to([*centres.values()], band)
    )
    medoid_sets = [
        struct(lit(k).alias("k"), lit([*solutions[k]]).alias("own")) for k in solutions
    ]
    candidate_sql = (
        "named_struct('distance', distances[m], 'is_other', m != name, 'medoid', m)"
    )
    return (
        curves.rows.withColumn("distances", distances)
        .select("*", inline(array(*medoid_sets)))
        .withColumn("nearest", expr(f"array_min(transform(own, m -> {candidate_sql}))"))
        .select("k", "name", "curve", "nearest.medoid", "nearest.distance")
    )


def _init_medoids(curves: CurveSet, clusters: int, band: int) -> Medoids:
    """Sample initial medoids, weighted by squared distance to the nearest chosen one (k-means++).

    Sampling is based on hashes of the curve names, so it is deterministic across runs.
    """
    medoids: Medoids = {}
    candidates_df = curves.rows.withColumn("distance", lit(1.0))
    for draw in range(clusters):
        uniform = (pmod(xxhash64("name", lit(draw)), lit(2**40)) + 0.5) / 2**40
        sampling_key = try_divide(-log(uniform), F.pow("distance", 2))
        eligible_df = candidates_df.where(col("distance") > _SAME_CURVE_TOLERANCE)
        selected = eligible_df.orderBy(sampling_key, "name").first()
        if selected is None:
            break
        medoids[selected.name] = selected.curve
        candidates_df = _assign_to_medoids(curves, {clusters: medoids}, band)
    return medoids


def _update_medoids(members: CurveSet, band: int) -> dict[int, Medoids]:
    """For each ``k`` and cluster, select the member with the least total intra-cluster distance."""

    def sum_rows(
        left: pd.DataFrame, _right: pd.DataFrame, distances: np.ndarray
    ) -> pd.DataFrame:
        return left[["k", "medoid", "name", "curve"]].assign(part=distances.sum(axis=1))

    schema = "k INT, medoid STRING, name STRING, curve ARRAY<DOUBLE>, part DOUBLE"
    partial_sums_df = compare_tiles(
        members, members, sum_rows, schema, band, within=["k", "medoid"]
    )
    # Sum as decimals so the result does not depend on the order of the partial sums.
    total = f"sum(CAST(part AS DECIMAL(28, 12))) - if(name = medoid, {_MIN_IMPROVEMENT:.12f}, 0)"
    medoids_df = (
        partial_sums_df.groupBy("k", "medoid", "name", "curve")
        .agg(expr(total).alias("total"))
        .groupBy("k", "medoid")
        .agg(F.min(struct("total", "name", "curve")).alias("best"))
    )
    solutions = defaultdict(dict)
    for k, name, curve in medoids_df.select("k", "best.name", "best.curve").collect():
        solutions[k][name] = curve
    return solutions


def _compute_silhouettes(members: CurveSet, band: int) -> DataFrame:
    def sum_by_cluster(
        left: pd.DataFrame, right: pd.DataFrame, distances: np.ndarray
    ) -> pd.DataFrame:
        keys = left[["k", "name", "medoid"]]
        return pd.concat(
            keys.assign(
                cluster=medoid,
                part=distances[:, indices].sum(axis=1),
                size=len(indices),
            )
            for medoid, indices in right.groupby("medoid").indices.items()
        )

    schema = (
        "k INT, name STRING, medoid STRING, cluster STRING, part DOUBLE, size BIGINT"
    )
    total = "double(sum(CAST(part AS DECIMAL(28, 15))))"
    max_dist = greatest("inside", "outside")
    silhouette = when(
        max_dist >= _ZERO_DISTANCE_TOLERANCE,
        (col("outside") - col("inside")) / max_dist,
    )
    return (
        compare_tiles(members, members, sum_by_cluster, schema, band, within=["k"])
        .groupBy("k", "name", "medoid", "cluster")
        .agg(expr(f"try_divide({total}, sum(size) - int(cluster = medoid)) AS mean"))
        .groupBy("k", "name", "medoid")
        .agg(
            expr("min(if(cluster = medoid, mean, NULL)) AS inside"),
            expr("min(if(cluster != medoid, mean, NULL)) AS outside"),
        )
        .select("k", "name", "medoid", zeroifnull(silhouette).alias("silhouette"))
    )
