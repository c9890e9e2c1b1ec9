"""Connected components of large graphs, by alternating star contractions.

Each step hangs the neighbours of every node on the least node among them. A
node's least neighbour is a pre-aggregated minimum and is joined back, so a
node with any number of edges is never collected. The number of steps grows
with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours on the least of them and itself: the greater ones, or else the lesser ones.

    ``edges`` has ``low`` < ``high``.
    """
    turned = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = turned.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other"))) if large else turned
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    if large:
        hung = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        hung = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return hung.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every node of ``edges`` (``a``, ``b``).

    Edges with a null end, and edges from a node to itself, connect nothing; nodes with no other edge are not returned.
    """
    current = settled(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        marks = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if marks == state:
            break
        state = marks
        current = settled(_star(_star(current, large=True), large=False))
    leaves = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
