"""Connected components by alternating large-star and small-star steps.

Every edge points from a node to a smaller one. The large-star step links the
larger neighbours of each node to the smallest node around it, the
small-star step does so for the smaller neighbours. Both keep the components and
soon turn each into a star around its smallest node: the number of rounds
grows with the logarithm of the longest path, not with its length. Edges are
checkpointed in the shared checkpoint folder every round, so that a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import reliable_checkpoint


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One step over edges (node, less). Links neighbours to the smallest node around their node."""
    around = edges
    if both_ways:
        around = edges.union(edges.select(F.col("less").alias("node"), F.col("node").alias("less")))
    smallest = around.groupBy("node").agg(F.least(F.min("less"), F.col("node")).alias("smallest"))
    if both_ways:
        linked = around.where("less > node").join(smallest, "node").select(F.col("less").alias("node"), "smallest")
    else:
        linked = around.join(smallest, "node").select(F.col("less").alias("node"), "smallest").union(smallest)
    return linked.where("node > smallest").select("node", F.col("smallest").alias("less")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the edges (a, b): the smallest node it is connected with.

    Nodes must be of one orderable type and not NULL. A node without a link to
    another is only listed if an edge leads from it to itself.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    own = reliable_checkpoint(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("less")).distinct())
    current, before = own.where("node > less"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "less"))).first()
        if state == before:
            break
        before = state
        current = reliable_checkpoint(_star(_star(current, both_ways=True), both_ways=False))
    roots = own.select(F.explode(F.array("node", "less")).alias("node")).distinct()
    return roots.join(current, "node", "left").select("node", F.coalesce("less", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> dict[str, DataFrame]:
    """Label each node with the smallest left-node id of its component.

    ``edges`` holds (left, right) pairs of integers, both non-NULL. Returns
    ``{"left": (node, component), "right": (node, component)}``.
    """
    # Left nodes come first in the order of nodes, so that the smallest node of a component is one of them.
    node = lambda side, name: F.struct(F.lit(side).alias("side"), F.col(name).cast("long").alias("id"))
    labels = connected_components(edges.select(node(0, left).alias("l"), node(1, right).alias("r")), "l", "r")
    labels = reliable_checkpoint(labels.select("node.side", "node.id", F.col("component.id").alias("component")))
    side = lambda n: labels.where(F.col("side") == n).select(F.col("id").alias("node"), "component")
    return {"left": side(0), "right": side(1)}
