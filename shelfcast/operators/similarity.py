"""Exact comparison of demand curves under dynamic time warping.

Curves are dealt into tiles of bounded size, and a task compares one tile with another. Only the
curves are shuffled. The distances stay inside the task, which returns what was asked of them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from shelfcast.functions import dtw
from shelfcast.functions.batches import as_lists, as_matrix
from shelfcast.operators.lookup import Lookup
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

# Peaks may be this many months apart and still be matched with each other.
DTW_BAND = 2
TILE_CURVES = 1024
# Distances that agree to this many decimals are ties, which go to the first name.
TIE_DECIMALS = 6

NEIGHBOURS_SCHEMA = "name STRING, neighbour STRING, distance DOUBLE"

# Turns two tiles, each sorted by name, and the matrix of their distances into result rows.
TileAggregator = Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame]


@dataclass(frozen=True)
class CurveSet:
    """Rows of a unique ``name`` and a ``curve``, computed once and counted."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, curves: DataFrame) -> "CurveSet":
        rows = checkpoint_df(curves.select("name", "curve"))
        return cls(rows, rows.count())

    @property
    def tiles(self) -> int:
        return max(1, ceil(self.count / TILE_CURVES))


def compare_tiles(
    left: CurveSet,
    right: CurveSet,
    summarize: TileAggregator,
    schema: str,
    band: int = DTW_BAND,
    within: Sequence[str] = (),
) -> DataFrame:
    """Summarise the distances of each pair of tiles, among curves that agree on ``within``."""
    keys = [*within, "left_tile", "right_tile"]

    def dealt(curves: CurveSet, own: str, other: str, other_tiles: int):
        # The curves are spread first, so that no single task makes all their copies.
        tasks = min(curves.tiles * other_tiles, task_count(curves.rows.sparkSession))
        rows = curves.rows.repartition(tasks, "name").select(
            *[col(name).alias(name) for name in curves.rows.columns],
            pmod(F.hash("name"), lit(curves.tiles)).alias(own),
            explode(sequence(lit(0), lit(other_tiles - 1))).alias(other),
        )
        return rows.repartition(task_count(rows.sparkSession), *keys).groupBy(*keys)

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if ours.empty or theirs.empty:
            return pd.DataFrame()
        ours, theirs = (
            tile.sort_values("name", ignore_index=True) for tile in (ours, theirs)
        )
        distances = dtw.distance_matrix(
            np.stack(ours["curve"]), np.stack(theirs["curve"]), band
        )
        return summarize(ours, theirs, distances)

    left_tiles = dealt(left, "left_tile", "right_tile", right.tiles)
    right_tiles = dealt(right, "right_tile", "left_tile", left.tiles)
    return left_tiles.cogroup(right_tiles).applyInPandas(compare, schema)


def compute_pairwise_distances(curves: CurveSet, band: int = DTW_BAND) -> DataFrame:
    """The distance of every pair, as ``NEIGHBOURS`` with the first name first.

    The result grows with the square of the curves. It suits a catalogue of categories; for
    products, use ``nearest_curves`` or ``approximate_neighbours``.
    """

    def upper_half(
        ours: pd.DataFrame, theirs: pd.DataFrame, distances: np.ndarray
    ) -> pd.DataFrame:
        names = ours["name"].to_numpy()
        others = theirs["name"].to_numpy()
        first_later = np.searchsorted(others, names, side="right")
        row, column = np.nonzero(np.arange(len(others)) >= first_later[:, None])
        return pd.DataFrame(
            {
                "name": names[row],
                "neighbour": others[column],
                "distance": distances[row, column],
            }
        )

    return compare_tiles(curves, curves, upper_half, NEIGHBOURS_SCHEMA, band)


def find_nearest_neighbours(
    curves: CurveSet, count: int, among: CurveSet | None = None, band: int = DTW_BAND
) -> DataFrame:
    """The ``count`` nearest of ``among`` to each curve, or without it the nearest other curves.

    Returns ``name, rank, neighbour, distance``.
    """
    summarize = make_top_k_aggregator(count, exclude_self=among is None)
    found = compare_tiles(curves, among or curves, summarize, NEIGHBOURS_SCHEMA, band)
    return rank_neighbours(found, count, F.round("distance", TIE_DECIMALS))


def match_nearest_curve(
    curves: DataFrame, among: CurveSet, band: int = DTW_BAND
) -> DataFrame:
    """For each ``name`` and ``curve``, the nearest of ``among``, as ``NEIGHBOURS``.

    If ``among`` is measured to be small, as a catalogue is, it travels to the tasks and the curves
    are not shuffled. Otherwise both sides are compared in tiles, with the same result.
    """
    if not (among.count and Lookup.of(among.rows, ["name"]).is_small):
        return find_nearest_neighbours(CurveSet.of(curves), 1, among, band).drop("rank")
    targets = among.rows.toArrow().sort_by("name")
    names = targets["name"].combine_chunks()
    points = as_matrix(targets["curve"].combine_chunks())
    at_once = TILE_CURVES**2 // among.count + 1

    def closest_of(some: pa.Array) -> pa.Array:
        distances = dtw.distance_matrix(as_matrix(some), points, band)
        best = distances.round(TIE_DECIMALS).argmin(axis=1)
        found = [names.take(best), pa.array(distances[np.arange(len(best)), best])]
        return pa.StructArray.from_arrays(found, ["neighbour", "distance"])

    @arrow_udf("neighbour STRING, distance DOUBLE")
    def closest(batch: pa.Array) -> pa.Array:
        firsts = range(0, len(batch), at_once)
        return pa.concat_arrays(
            [closest_of(batch.slice(first, at_once)) for first in firsts]
        )

    return curves.select("name", closest("curve").alias("found")).select(
        "name", "found.*"
    )


def make_top_k_aggregator(count: int, exclude_self: bool) -> TileAggregator:
    """A summary that keeps, as ``NEIGHBOURS``, the nearest few curves of the other tile."""

    def nearest(
        ours: pd.DataFrame, theirs: pd.DataFrame, distances: np.ndarray
    ) -> pd.DataFrame:
        names = ours["name"].to_numpy()
        others = theirs["name"].to_numpy()
        order = np.argsort(distances.round(TIE_DECIMALS), axis=1, kind="stable")
        order = order[:, : count + exclude_self]
        found = pd.DataFrame(
            {
                "name": names.repeat(order.shape[1]),
                "neighbour": others[order].ravel(),
                "distance": np.take_along_axis(distances, order, axis=1).ravel(),
            }
        )
        return found[found["name"] != found["neighbour"]] if exclude_self else found

    return nearest


def rank_neighbours(found: DataFrame, count: int, closeness: Column) -> DataFrame:
    """Number each curve's neighbours from 1 and keep the first ``count``."""
    rank = row_number().over(Window.partitionBy("name").orderBy(closeness, "neighbour"))
    ranked = found.select("name", rank.alias("rank"), "neighbour", "distance")
    return ranked.where(col("rank") <= count)


def distances_to(landmarks: Sequence[Sequence[float]], band: int = DTW_BAND) -> Column:
    """The array of distances from the ``curve`` column to each of a few given curves."""
    targets = np.array(landmarks)

    @arrow_udf("ARRAY<DOUBLE>")
    def measure(curves: pa.Array) -> pa.Array:
        return as_lists(dtw.distance_matrix(as_matrix(curves), targets, band))

    return measure("curve")
