"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. A long chain converges in a
logarithmic number of steps. Neighbour lists are never collected: each step computes the minimum
neighbour, which Spark aggregates map-side, and joins it back with hot keys salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.operators.skew import lookup_join
from nextbuy.sources.workspace import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the ``(node, neighbour)`` edge list.

    A root is the smallest node of its component.
    """

    def run_until_converged() -> DataFrame:
        endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
            "node", "neighbour"
        ).alias("root")
        directed_edges = materialize(
            edges.select(*endpoints).filter("node != root").distinct(), "edges"
        )
        while not _is_star_forest(directed_edges):
            directed_edges = materialize(
                _small_star(materialize(_large_star(directed_edges), "edges")), "edges"
            )
        return directed_edges

    return materialize_with_cleanup(run_until_converged, "components")


def _symmetrize_edges(directed_edges: DataFrame) -> DataFrame:
    endpoints = ("node", "root")
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    return directed_edges.select(F.inline(F.array(*directions)))


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(directed_edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = directed_edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(
        directed_edges.withColumnRenamed("root", "parent"),
        min_neighbours,
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "parent").alias("root"))


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = directed_edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(directed_edges, min_neighbours, ["node"], "inner")
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()
