"""Approximate nearest neighbours among very many curves.

Similar curves agree on which of a few landmark curves are closest to them (Chávez, Figueroa and
Navarro, 2008). Sorting by that ranking therefore brings them together. The sorted curves are cut
into runs of equal length and compared exactly within each run, and several such orderings make up
for each other's cuts. No run can grow, however many curves are alike or equal.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, xxhash64

from shelfcast.functions import dtw
from shelfcast.operators.numbering import number_rows
from shelfcast.operators.similarity import (
    DTW_BAND,
    NEIGHBOURS_SCHEMA,
    CurveSet,
    distances_to,
    make_top_k_aggregator,
    rank_neighbours,
)
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

CURVES_PER_BUCKET = 256

_LANDMARKS_PER_ORDERING = 32
_RANKED_LANDMARKS = 8


def choose_ordering_count(curve_count: int) -> int:
    """True neighbours are closer in a larger set, so finding them takes slowly more orderings."""
    return max(4, ceil(0.7 * curve_count**0.2))


def approximate_neighbours(
    curves: CurveSet,
    count: int,
    band: int = DTW_BAND,
    run_curves: int = CURVES_PER_BUCKET,
) -> DataFrame:
    """Nearly the ``count`` nearest other curves of each, as ``name, rank, neighbour, distance``.

    The choice of neighbours is approximate; their distances are exact.
    """
    orderings = choose_ordering_count(curves.count)
    run_curves = max(run_curves, 2 * (count + 1), _LANDMARKS_PER_ORDERING)
    found = _nearest_in_buckets(
        _assign_buckets(curves, orderings, run_curves, band), count, band
    )
    return rank_neighbours(found, count, col("distance"))


def _assign_buckets(
    curves: CurveSet, orderings: int, run_curves: int, band: int
) -> DataFrame:
    """Each curve once per ordering, with the number of the ``run`` it falls into."""
    shuffled = curves.rows.orderBy(xxhash64("name"), "name")
    drawn = shuffled.take(orderings * _LANDMARKS_PER_ORDERING)
    own = f"slice(distances, ordering * {_LANDMARKS_PER_ORDERING} + 1, {_LANDMARKS_PER_ORDERING})"
    by_distance = (
        f"sort_array(transform({own}, (distance, landmark) -> (distance, landmark)))"
    )
    ranked = checkpoint_df(
        curves.rows.repartition(task_count(curves.rows.sparkSession), "name")
        .withColumn("distances", distances_to([row.curve for row in drawn], band))
        .withColumn("ordering", explode(sequence(lit(0), lit(orderings - 1))))
        .withColumn(
            "ranking", F.slice(expr(f"{by_distance}.landmark"), 1, _RANKED_LANDMARKS)
        )
        .drop("distances")
    )
    placed = number_rows(
        ranked, ["ordering", "ranking", xxhash64("ordering", "name"), "name"]
    )
    runs = ceil(curves.count / run_curves)
    run = expr(f"CAST(position AS DECIMAL(19)) * {runs} div {curves.count}")
    return placed.rows.select(run.alias("run"), "name", "curve")


def _nearest_in_buckets(runs: DataFrame, count: int, band: int) -> DataFrame:
    nearest = make_top_k_aggregator(count, exclude_self=True)

    def search(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("name", ignore_index=True)
        points = np.stack(run["curve"])
        return nearest(run, run, dtw.distance_matrix(points, points, band))

    spread = runs.repartition(task_count(runs.sparkSession), "run")
    found = spread.groupBy("run").applyInPandas(search, NEIGHBOURS_SCHEMA)
    return found.repartition("name").dropDuplicates(["name", "neighbour"])
