"""Connected components by randomised contraction.

Each round gives every node a random rank and maps it to the lowest-ranked
node among itself and its neighbours; the edges are then rewritten to the
nodes they map to. Every round removes a constant share of the remaining nodes
in expectation, whatever the shape of the graph, so a chain of n nodes needs a
number of rounds in the order of log n (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). The loop ends when no edge is left.

Each round is written to the shared checkpoint folder, so the lineage stays
short and a lost executor costs one round, not all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildrange.sinks import written


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``.

    Two nodes have the same root exactly when they are connected; the root is
    some node of the component. Edges from a node to itself, repeated edges and
    edges with a NULL end add nothing; a node without another edge is not listed.
    """
    spark, run = edges.sparkSession, uuid.uuid4().hex
    steps: list[DataFrame] = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        return written(spark, df, f"components/{run}", f"{name}-{len(steps)}")

    graph = stage(edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "graph")
    while not graph.isEmpty():
        turn = len(steps)

        def ranked(node: Column, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))

        both = graph.union(graph.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(ranked(F.col("b"))).alias("near"))
        to = stage(lowest.select(F.col("a").alias("node"), F.least("near", ranked(F.col("a")))["node"].alias("root")), "root")
        ends = graph
        for end in ("a", "b"):
            ends = ends.join(to.withColumnsRenamed({"node": end, "root": f"to_{end}"}), end)
        steps.append(to)
        moved = ends.where(F.col("to_a") != F.col("to_b"))
        graph = stage(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "graph")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``(grp, node)`` rows with the smallest node of their component.

    ``edges`` holds undirected adjacency ``(a, b)`` in both directions; only
    edges with both ends in a group count for that group. Returns
    ``grp, node, component``.
    """
    members = nodes.select("grp", "node").distinct()
    local = (
        members.withColumnRenamed("node", "a")
        .join(edges.select("a", "b").where(F.col("a") < F.col("b")), "a")
        .join(members.withColumnRenamed("node", "b"), ["grp", "b"])
        .select(F.struct("grp", F.col("a").alias("node")).alias("a"), F.struct("grp", F.col("b").alias("node")).alias("b"))
    )
    roots = component_roots(local).select("node.*", "root")
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    found = roots.join(names, "root").select("grp", "node", "component")
    return members.join(found, ["grp", "node"], "left").select("grp", "node", F.coalesce("component", "node").alias("component"))
