"""Resolving parent pointers (transfer and callback chains) to their roots.

Every contact points to at most one parent, so the contacts form a forest
whose trees may end in a cycle.  Roots are found by pointer doubling: each
round joins every node's current ancestor to that ancestor's own ancestor,
so a chain of depth ``n`` resolves in about ``log2(n)`` rounds, each one
equi-join, whatever the chain lengths.  Nodes that share an ancestor meet on
one join key; adaptive execution splits such skewed partitions.

A parent that is not itself a node is a root.  When a chain ends in a cycle,
its root is the smallest ID on the cycle: the cycle is cut there and the
doubling runs again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.session import checkpoint_root


def _initial_state(nodes: DataFrame) -> DataFrame:
    has_parent = F.col("parent").isNotNull()
    return nodes.select(
        "id", F.col("virtual"),
        F.coalesce("parent", "id").alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("depth"),
        F.coalesce("parent", "id").alias("path_min"),
        (~has_parent).alias("done"))


def _double(state: DataFrame) -> DataFrame:
    """One doubling round: every unresolved node jumps to its ancestor's
    ancestor.  Resolved nodes pass through without joining."""
    s, t = state.where(~F.col("done")).alias("s"), state.alias("t")
    jumped = (s.join(t, F.col("s.anc") == F.col("t.id"), "left")
              .select(F.col("s.id").alias("id"), F.col("s.virtual").alias("virtual"),
                      F.coalesce(F.col("t.anc"), F.col("s.anc")).alias("anc"),
                      (F.col("s.depth") + F.coalesce(F.col("t.depth"), F.lit(0))).alias("depth"),
                      F.least(F.col("s.path_min"), F.coalesce(F.col("t.path_min"), F.col("s.path_min")))
                      .alias("path_min"),
                      F.coalesce(F.col("t.done"), F.lit(True)).alias("done")))
    return state.where(F.col("done")).unionByName(jumped)


def _run(nodes: DataFrame, max_rounds: int) -> DataFrame:
    state = _initial_state(nodes).checkpoint(eager=True)
    for _ in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        state = _double(state).checkpoint(eager=True)
    return state


def resolve_roots(edges: DataFrame, node: str = "contact_id", parent: str = "parent_id") -> DataFrame:
    """Root and depth of every node.

    ``edges`` holds one row per node with its parent (NULL, or equal to the
    node, for none).  Returns ``id``, ``root``, ``depth`` (parent steps from
    the node to its root) and ``virtual`` (true for a parent ID that is not a
    node; such an ID is the root of its chain).
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col(node).alias("id"),
                         F.when(F.col(parent) != F.col(node), F.col(parent)).alias("parent"),
                         F.lit(False).alias("virtual")).checkpoint(eager=True)
    missing = (nodes.where(F.col("parent").isNotNull()).select(F.col("parent").alias("id")).distinct()
               .join(nodes.select("id"), "id", "left_anti")
               .select("id", F.lit(None).cast("string").alias("parent"), F.lit(True).alias("virtual")))
    graph = nodes.unionByName(missing).checkpoint(eager=True)
    size = graph.count()
    # After this many rounds a path covers more steps than there are nodes,
    # so a node that is still unresolved leads into a cycle.
    rounds = max(1, math.ceil(math.log2(max(size, 2)))) + 1
    state = _run(graph, rounds)
    cyclic = state.where(~F.col("done"))
    if cyclic.limit(1).count() > 0:
        # Every unresolved node's ancestor now lies on its cycle, and that
        # ancestor's path minimum spans the whole cycle: the cycle's root.
        on_cycle = state.select(F.col("id").alias("_a"), F.col("path_min").alias("_cycle_root"))
        cut = (cyclic.join(on_cycle, cyclic.anc == on_cycle._a).select(F.col("_cycle_root").alias("id"))
               .distinct().withColumn("_cut", F.lit(True)))
        graph = (graph.join(cut, "id", "left")
                 .select("id", F.when(F.col("_cut").isNull(), F.col("parent")).alias("parent"), "virtual")
                 .checkpoint(eager=True))
        state = _run(graph, rounds)
    return state.select("id", F.col("anc").alias("root"), "depth", "virtual")
