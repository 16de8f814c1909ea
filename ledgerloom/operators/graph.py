"""Connected components of a graph held as an edge DataFrame.

Callers keep the graph sparse: things that share a value are linked to a node for that
value, or to one of their number, and never pairwise.

Algorithm: contraction. Each round every remaining node picks the neighbour that comes
first in a shuffled order (a hash of the id and the round), the links so chosen are
followed for two steps, and every edge is redrawn between the nodes they lead to. Loops and
repeated edges go. A link need not be followed to its end: its edges then still join the
nodes on the way, and later rounds contract those. Nodes that nobody picked disappear, a
share of every chain and all leaves of a star, so the rounds grow with the logarithm of the
graph. The links of all rounds are applied to the nodes once, at the end, and each node
gets the smallest id of its component.

A node can have a large share of all edges. What joins such edges is written out first, one
row per node, so adaptive execution can split the hot node's edges over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _follow(links: DataFrame, via: DataFrame) -> DataFrame:
    """``links`` (node, root) with each root replaced by the root that ``via`` gives it."""
    step = via.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
    return links.join(step, links.root == step["_at"], "left").select(
        "node", F.coalesce("_next", "root").alias("root")
    )


def _contraction(edges: DataFrame, turn: int) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b; both directions given)."""
    order = F.xxhash64(F.col("b"), F.lit(turn))
    picked = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.struct(order, F.col("b"))).alias("root")), "graph-picks"
    )
    # Two nodes that picked each other are the end of their links; the smaller one is the root.
    back = picked.select(F.col("node").alias("_at"), F.col("root").alias("_back"))
    links = picked.join(back, picked.root == back["_at"]).select(
        "node", F.when((F.col("_back") == F.col("node")) & (F.col("node") < F.col("root")), F.col("node")).otherwise(F.col("root")).alias("root")
    )
    return materialize(_follow(links, links), "graph-links")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component: (node, component).

    ``edges`` holds undirected edges as (src, dst) ids of one type; a node without
    neighbours can be given as an edge to itself. Edges with a NULL end are ignored.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = e.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    both = e.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    rest = materialize(both.select("e.*").where("a != b").distinct(), "graph-edges")
    rounds = []
    while not rest.isEmpty():
        roots = _contraction(rest, len(rounds))
        half = _follow(rest.select(F.col("b").alias("node"), F.col("a").alias("root")), roots)
        full = _follow(half.select(F.col("root").alias("node"), F.col("node").alias("root")), roots)
        rest = materialize(full.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a != b").distinct(), "graph-edges")
        rounds.append(roots)
    found = nodes.select("node", F.col("node").alias("root"))
    for roots in rounds:
        found = _follow(found, roots)
    found = materialize(found, "graph-nodes")
    least = materialize(found.groupBy("root").agg(F.min("node").alias("component")), "graph-components")
    return found.join(least, "root").select("node", "component")
