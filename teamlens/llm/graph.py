"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and the node itself.

    The large step moves neighbours above the node, the small step those below it.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    joined = edges.join(lowest, "u")
    if large:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return moved.filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); a component is named by its smallest node.

    Alternates large-star and small-star steps until every node hangs directly on
    its smallest node. A node's neighbours never meet in one task, and each round is
    stored in the shared folder. Nodes without an edge are not returned.
    """
    current, seen = edges.select("u", "v").filter("u <> v"), None
    while True:
        current = materialize(_star(_star(current, large=True), large=False), "component-edges")
        mark = current.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            break
        seen = mark
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return roots.unionByName(current.select(F.col("u").alias("node"), F.col("v").alias("component")))
