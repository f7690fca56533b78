"""Graph operators on edge tables: ancestor closure of a forest (cycles allowed) and
connected components.

Both iterate DataFrame joins until nothing changes, with the number of rounds growing
with the logarithm of the longest path (closure) or with the graph's diameter shortened
by pointer jumping (components). Each round's result is written as a table in the
shared checkpoint folder and read back, so the plan and the lineage stay one round long
and a lost executor costs one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stage_table


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """All (node, ancestor) pairs of a parent table, the node itself included.

    ``nodes`` has columns ``node`` (unique) and ``parent`` (NULL, or a node id; a parent
    naming no node counts as NULL). An ancestor is any node reached by following
    ``parent`` upward; on a cycle each node is listed once. The closure doubles the path
    length it covers each round: pairs (m, a) and (a, b) give (m, b), so a chain of
    depth d needs about log2(d) rounds. The output holds one row per node and ancestor,
    the sum of the depths, never pairs of nodes under a shared ancestor.
    """
    ids = nodes.select(F.col("node").alias("parent")).distinct()
    edges = nodes.where(F.col("parent").isNotNull()).join(ids, "parent", "left_semi") \
        .select(F.col("node"), F.col("parent").alias("anc"))
    selves = nodes.select("node", F.col("node").alias("anc"))
    closure = stage_table(selves.unionByName(edges).distinct())
    size = closure.count()
    while True:
        right = closure.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"))
        longer = closure.join(right, "anc").select("node", F.col("anc2").alias("anc"))
        grown = stage_table(closure.unionByName(longer).distinct())
        new_size = grown.count()
        closure = grown
        if new_size == size:
            return closure
        size = new_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component = smallest node id).

    ``edges`` has columns ``src`` and ``dst`` (undirected; rows with a null end are passed
    over). Each round every node moves to the node in its neighbourhood, itself included,
    that comes first in an order drawn anew for the round, then once more to where that one
    went. Links that end up inside one node vanish and the rest are merged, so the graph
    shrinks by a constant factor each round whatever its shape: cliques and stars take one
    or two rounds, a chain as many as the logarithm of its length.
    """
    # Read twice below; what finds the edges may be the dearest part of a job.
    edges = stage_table(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                        .where("a is not null and b is not null"))
    links = stage_table(edges.where("a != b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct())
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    where = stage_table(ends.select("node", F.col("node").alias("at")))
    turn = 0
    while not links.isEmpty():
        turn += 1
        near = links.select("a", "b").union(links.select("b", "a"))
        order = F.xxhash64(F.lit(turn), F.col("b"))
        first = near.groupBy("a").agg(F.min_by("b", order).alias("b"), F.min(order).alias("h"))
        own = F.xxhash64(F.lit(turn), F.col("a"))
        step = stage_table(first.select("a", F.when(F.col("h") < own, F.col("b"))
                                        .otherwise(F.col("a")).alias("to")))
        then = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
        move = stage_table(step.join(then, "to").select("a", F.col("next").alias("to")))
        other = move.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        moved = links.join(move, "a").join(other, "b").where("to != b_to")
        links = stage_table(moved.select(F.least("to", "b_to").alias("a"),
                                         F.greatest("to", "b_to").alias("b")).distinct())
        where = stage_table(where.join(move.select(F.col("a").alias("at"), "to"), "at", "left")
                            .select("node", F.coalesce("to", "at").alias("at")))
    smallest = where.groupBy("at").agg(F.min("node").alias("component"))
    return where.join(smallest, "at").select("node", "component")


__all__ = ["ancestor_closure", "connected_components"]
