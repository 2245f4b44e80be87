"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from threadwarden.execution import staged
from threadwarden.llm.skew import aggregate_for_skew_join


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable over edges ``a``, ``b``.

    The smallest node of a component has no output row. Self-loops and edges with a null endpoint
    are ignored. The iteration count grows with the logarithm of the component size. Iterations
    never increase the edge count, and each is staged to the shared directory. A node's neighbours
    are only ever aggregated to their minimum, never collected.
    """
    edges = staged(
        links.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
        .filter("least < node and degree > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["node"], least=F.min("other")
    ).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        edges.join(
            aggregate_for_skew_join(edges, ["node"], least=F.min("other")), "node"
        )
        .select(source.alias("node"), col("least").alias("other"))
        .distinct()
    )
