"""Distributed graph traversal for chains that are too long or too numerous for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, when

from threadwarden.execution import skew_join, staged


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return the terminal node (``end``) of each node's chain and the distance to it in ``hops``.

    ``edges`` has one row per ``node`` with its ``successor`` (null for terminal nodes) and an
    optional ``hops`` weight. Nodes that lead into a cycle or to an unknown node are dropped. Uses
    pointer jumping, so a chain of n edges takes about log2(n) joins.
    """
    paths = staged(
        edges.select(
            "node",
            coalesce("successor", "node").alias("end"),
            when(col("successor").isNull(), 0)
            .otherwise(_hop_count(edges))
            .alias("hops"),
            col("successor").isNull().alias("arrived"),
        )
    )
    prev_n_pending = None
    n_pending = paths.filter("NOT arrived").count()
    while n_pending not in (0, prev_n_pending):
        next_paths = paths.toDF("end", "next_end", "more_hops", "arrives")
        extended = skew_join(
            paths.filter("NOT arrived"), next_paths, "end", col("node")
        ).select("node", "next_end", col("hops") + col("more_hops"), "arrives")
        paths = staged(paths.filter("arrived").union(extended))
        prev_n_pending = n_pending
        n_pending = paths.filter("NOT arrived").count()
    return paths.filter("arrived").drop("arrived")


def shortest_hops(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from any of the ``roots`` to each reachable ``node``.

    ``edges`` holds distinct pairs of ``source`` and ``node``. The graph is expected to consist
    mostly of chains: a node with in-degree 1 is a fixed distance from the nearest upstream root or
    junction. Chains are contracted recursively into shortcut edges, so paths that diverge and
    rejoin also become chains. Iterative edge relaxation is used only once no chains remain.
    """
    edges = edges.withColumn("hops", _hop_count(edges))
    in_edges = edges.unionByName(roots, allowMissingColumns=True).groupBy("node")
    sole_predecessor = when(count("*") == 1, first("source")).alias("successor")
    chain_paths = find_chain_ends(
        in_edges.agg(sole_predecessor, F.min("hops").alias("hops"))
    )
    shortcuts = staged(
        edges.join(chain_paths.filter("hops = 0"), "node", "left_semi")
        .join(chain_paths.toDF("source", "end", "before"), "source")
        .filter("end <> node")
        .groupBy("node", "end")
        .agg(F.min(col("before") + col("hops")).alias("hops"))
    )
    if shortcuts.isEmpty() or chain_paths.filter("hops > 0").isEmpty():
        return _extend_paths(_relax_distances(roots, shortcuts), chain_paths)
    junction_distances = shortest_hops(
        roots, shortcuts.withColumnRenamed("end", "source")
    )
    return _extend_paths(staged(junction_distances), chain_paths)


def _hop_count(edges: DataFrame) -> Column:
    return (col("hops") if "hops" in edges.columns else lit(1)).cast("bigint")


def _extend_paths(distances: DataFrame, paths: DataFrame) -> DataFrame:
    reachable = skew_join(
        paths, distances.toDF("end", "before"), "end", salt=col("node")
    )
    return reachable.select("node", (col("before") + col("hops")).alias("hops"))


def _relax_distances(roots: DataFrame, shortcuts: DataFrame) -> DataFrame:
    distances = frontier = roots.select("node", lit(0).cast("bigint").alias("hops"))
    while not frontier.isEmpty():
        relaxed = staged(
            distances.withColumn("previous", col("hops"))
            .unionByName(_extend_paths(frontier, shortcuts), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("previous").alias("previous"))
        )
        distances = relaxed.drop("previous")
        frontier = relaxed.filter("previous IS NULL OR hops < previous").drop(
            "previous"
        )
    return distances
