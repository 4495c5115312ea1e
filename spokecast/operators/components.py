"""Connected components using alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length. Neighbours are never collected into a list, and the edges of
high-degree nodes are distributed across tasks.
"""

from pyspark.sql import DataFrame

from spokecast.functions.columns import aliased_exprs
from spokecast.operators.lookup import Lookup
from spokecast.sources.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the minimum node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    directed_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        directed_edges, metrics = materialize_with_metrics(
            directed_edges.distinct(), links="count(*)"
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _contract_edges(directed_edges, metrics["links"])


def _contract_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to the minimum node in its neighbourhood.
    Small-star does the same for its smaller neighbours and the node itself.
    """
    min_neighbours = _min_neighbours(edges)
    root_lookup = Lookup.counted(
        min_neighbours.selectExpr("node AS root", "least"), ["root"], edge_count
    )
    large_star = root_lookup.onto(edges, "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )
    node_lookup = Lookup.counted(
        _min_neighbours(large_star).drop("readings"),
        ["node"],
        edge_count,
        loads=min_neighbours,
    )
    return node_lookup.onto(large_star).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        *aliased_exprs(least="min(root)", readings="count(*)")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has exactly one root or is itself a root."""
    endpoints = edges.selectExpr("stack(2, node, false, root, true) AS (id, is_root)")
    degrees = endpoints.groupBy("id").agg(
        *aliased_exprs(roots="count_if(NOT is_root)", is_root="bool_or(is_root)")
    )
    return degrees.where("roots + int(is_root) > 1").count() == 0
