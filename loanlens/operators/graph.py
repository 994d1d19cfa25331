"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    `links` has two columns of node ids, one row per undirected link; repeated links, self-links
    and links with a NULL end change nothing. Returns `node`, `component`, one row per node with a
    link to another node. An empty input gives an empty result.

    Every round gives the nodes a fresh random order, moves each node to its first neighbour and
    keeps the links between different targets. That at least removes a constant share of the
    nodes, so chains as well as stars shrink to nothing in a logarithmic number of rounds. Only
    the number of remaining links reaches the driver. Neighbours are reduced by a partial
    aggregate, so a node with very many links costs each task one row.
    The tables joined here grow with the graph, so they are merged, never broadcast by way of the driver.
    """
    a, b = links.columns
    # Both functions skip NULL, so a link with one end becomes a self-link and goes.
    edges = shared(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .where("a < b").distinct())
    moves: list[DataFrame] = []
    while not moves or not edges.isEmpty():
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("a").alias("next")),
            F.struct(F.col("a").alias("node"), F.col("b").alias("next")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("next")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("next")))).alias("end")).select("end.*")
        first = F.min_by("next", F.struct(F.xxhash64("next", F.lit(len(moves))), F.col("next")))
        move = shared(ends.groupBy("node").agg(first.alias("target")))
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("target").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("target").alias("y"))
        edges = shared(edges.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where("x != y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    placed = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("target"), F.col("target").alias("later"))
        placed = (placed.join(later.hint("merge"), "target", "left")
                  .select("node", F.coalesce("later", "target").alias("target")))
    placed = shared(placed)
    names = placed.groupBy("target").agg(F.min("node").alias("component"))
    return placed.join(names.hint("merge"), "target").select("node", "component")
