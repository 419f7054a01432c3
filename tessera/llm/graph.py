"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the least of them and the node itself.

    With ``larger`` only the neighbours above the node move, otherwise the node and those
    below it.
    """
    if larger:
        edges = edges.union(edges.select("low", "high").toDF("high", "low"))
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
    if larger:
        root = F.least("least", "node")
        moved = joined.where("low > node").select(F.col("low").alias("high"), root.alias("low"))
    else:
        moved = (joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", F.col("least").alias("low"))))
    return moved.where("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node with an edge (``node``) and the least node that it is connected to (``root``).

    ``edges`` has two columns of one orderable type.  Alternates stars over larger and smaller
    neighbours, which halves distances, until nothing changes.  Every step is a grouping and
    a join and is checkpointed; no part of the graph passes through the driver.
    """
    a, b = edges.columns
    state = cut_lineage(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        state = cut_lineage(_stars(_stars(state, True), False))
    nodes = state.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.union(state.select("low", "low").distinct())
