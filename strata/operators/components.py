"""Connected components of a graph given as a table of edges.

Randomised contraction: in each round every node points to the member of its
closed neighbourhood with the smallest hash, edges move to the nodes pointed
to, and loops vanish.  Fresh hashes in every round shrink any graph, long
chains included, by a constant factor on average, so the number of rounds is
logarithmic.  All rounds are joins and aggregates over stored tables; nodes
and edges never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``.

    Nodes of one component share a root, which is one of them.  Loops and
    repeated edges are allowed; an empty table gives an empty result.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    roots = None
    turn = 0
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = lambda node: F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("h"), F.col(node).alias("n"))
        step = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("near"))
            .select("node", F.least("near", rank("node"))["n"].alias("next")),
            "component-step")
        a_step = step.select(F.col("node").alias("a"), F.col("next").alias("a_next"))
        b_step = step.select(F.col("node").alias("b"), F.col("next").alias("b_next"))
        edges = stored(
            edges.join(a_step, "a").join(b_step, "b")
            .where("a_next != b_next")
            .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b")).distinct(),
            "edges")
        if roots is None:
            roots = step.select("node", F.col("next").alias("root"))
        else:
            moved = step.select(F.col("node").alias("root"), "next")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        turn += 1
    return stored(roots, "components")
