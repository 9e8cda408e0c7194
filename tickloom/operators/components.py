"""Connected components of a graph represented as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import aliased_columns, project, named_struct
from tickloom.operators.joins import join_with_adaptive_skew
from tickloom.storage import iterate_until

_SYMMETRIC_EDGES = f"inline(array({named_struct(node='high', other='low')}, {named_struct(node='low', other='high')}))"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to the smallest node in its ``component``, which gets no row itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (SoCC 2014). The edge count never grows, and even a long chain converges in about log n iterations.
    """
    canonical_edges = project(
        edges.filter("a != b"), high="greatest(a, b)", low="least(a, b)"
    )
    stars = iterate_until(
        canonical_edges.distinct(),
        lambda df: _small_star(_large_star(df)),
        until=_is_star_forest,
    )
    return project(stars, node="high", component="low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(*aliased_columns(low="high")).agg(
        *aliased_columns(lowest="min(low)")
    )
    return project(
        join_with_adaptive_skew(edges, min_neighbours, ["low"], "left"),
        "high",
        low="coalesce(lowest, low)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
    new_edges = project(
        join_with_adaptive_skew(edges, min_neighbours, ["high"]),
        high="IF(low = lowest, high, low)",
        low="lowest",
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = edges.selectExpr(_SYMMETRIC_EDGES).groupBy("node")
    return (
        by_node.agg(*aliased_columns(unsettled="count(*) > 1 AND min(other) < node"))
        .filter("unsettled")
        .isEmpty()
    )
