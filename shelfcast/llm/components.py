"""Connected components using the alternating large-star/small-star method (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfcast.operators.lookup import Lookup
from shelfcast.workspace import checkpoint_df


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)``, where ``component`` is the component's minimum node id.

    The minimum node itself is omitted. ``pairs`` has two id columns, in either order, and may
    contain duplicates. Iteration stops when the edges form a star forest, which takes a number of
    steps polylogarithmic in the node count. Neighbours are only ever aggregated to their minimum,
    so there is no limit on node degree.
    """
    endpoints = pairs.toDF("a", "b").filter("a != b")
    edges = endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while not _is_star_forest(edges := checkpoint_df(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _with_smallest_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
    return Lookup.computed(min_neighbours, [join_key]).attach(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _with_smallest_neighbour(edges, "low")
    return edges.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges = _with_smallest_neighbour(edges, "high")
    return edges.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
