"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node to the smallest of them.

    The large star moves a node's larger neighbours, the small star the node and its smaller
    ones; together they keep every component connected. Only minima are grouped, so a node with
    very many neighbours is combined before the shuffle.
    """
    if larger:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    moved = edges.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (moved.select("u", "m").union(moved.select("v", "m"))).toDF("u", "v")
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node of its component) for every node of ``edges``.

    ``edges`` has two long columns; direction, repeats and self-links don't matter, and rows
    with a null are ignored. Nodes without a link to another node aren't returned. Each step is
    written to the checkpoint folder; only two numbers of it reach the driver.
    """
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
