"""Connected components of a graph given by its edges, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step that hangs neighbours on the smallest one: the larger neighbours of a node, or the smaller."""
    turned = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = turned.union(turned.select("b", "a")) if large else turned
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    hung = around.join(lowest, F.col("a") == F.col("node"))
    moved = hung.where("b > a" if large else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    kept = lowest.where("low < node").select("node", "low")
    return moved.union(kept).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates the two star steps, which flatten each component in a number of rounds that grows with the
    logarithm of its size. Each round is written to the shared folder; nothing is collected but a count.
    """
    edges, before = stored(edges.select("a", "b").where("a <> b").distinct(), "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = stored(_star(_star(edges, large=True), large=False), "components"), state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b")).distinct()
