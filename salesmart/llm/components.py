"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

#: Edges that make a task worth its files. Graphs shrink to few edges long before they are done.
EDGES_A_TASK = 1 << 16


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; map-side minima keep nodes with many edges cheap."""
    return edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        both.join(_nearest(both), "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .where("node != other")
        .coalesce(tasks)
    )


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    joined = down.join(_nearest(down), "node")
    ends = F.explode(F.array("node", "other")).alias("node")
    return (
        joined.select(ends, F.col("low").alias("other"))
        .where("node != other")
        .coalesce(tasks)
        .distinct()
        .coalesce(tasks)
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (node, other), the component being its smallest node.

    Edges may repeat and stand in either direction; those with a null end or of a node with itself
    are left out. Each pass is written to the checkpoint folder, so a lost executor costs one pass.
    """
    edges = saved(edges.where("node != other").select("node", "other").distinct())
    tasks, size = edges.count() // EDGES_A_TASK + 1, None
    while True:
        edges = saved(_small_star(_large_star(edges.coalesce(tasks), tasks), tasks))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == size:
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        size = now
