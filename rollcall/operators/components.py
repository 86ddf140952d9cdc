"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and long chains take a polylogarithmic number of passes.
"""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs
from rollcall.operators.skew import (
    HOT_ROWS,
    HotKeys,
    find_hot_keys_from_counts,
    salted_join,
)
from rollcall.session import RollingCheckpoint


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given an edge list ``(a, b)``, map each ``node`` to the smallest node in its component (``root``).

    Root nodes have no output row. Each iteration is checkpointed, then the previous checkpoint is deleted.
    """
    edges = (
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    checkpoint = RollingCheckpoint("edges")
    while True:
        edges = checkpoint.stage(edges)
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        degrees = symmetric_edges.groupBy("node").agg(
            *exprs("count(*) AS degree", "count_if(other < node) AS down")
        )
        # At convergence, every node is either a root (no smaller neighbour) or a leaf (only one neighbour).
        unconverged_count, max_degree = degrees.selectExpr(
            "count_if(down > 0 AND degree > 1)", "max(degree)"
        ).first()
        if not unconverged_count:
            return edges.selectExpr("node", "other AS root")
        hot_keys = (
            find_hot_keys_from_counts(degrees, ["node"], "degree")
            if max_degree >= HOT_ROWS
            else {}
        )
        edges = _small_star(_large_star(symmetric_edges, hot_keys), hot_keys)


def _with_min_neighbour(
    edges: DataFrame, neighbours: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``smallest`` column to each edge: the minimum of its node and that node's ``neighbours``."""
    min_neighbours = neighbours.groupBy("node").agg(
        *exprs("least(node, min(other)) AS smallest")
    )
    return salted_join(
        edges, min_neighbours, ["node"], spread_by=["other"], hot_keys=hot_keys
    )


def _large_star(symmetric_edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = symmetric_edges.filter("other > node")
    return (
        _with_min_neighbour(edges_to_larger, symmetric_edges, hot_keys)
        .selectExpr("other AS node", "smallest AS other")
        .distinct()
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node_expr = "IF(other = smallest, node, other) AS node"
    return (
        _with_min_neighbour(edges, edges, hot_keys)
        .selectExpr(node_expr, "smallest AS other")
        .distinct()
    )
