"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import cut_lineage


def _star_round(links: DataFrame) -> DataFrame:
    """Hang every node under the smallest node within two steps of it."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        links.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(nearest, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("high"), F.col("m").alias("low")
    )
    lowest = large.groupBy("high").agg(F.min("low").alias("m"))
    ends = large.join(lowest, "high").select(
        F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e")
    )
    return ends.select("e.high", "e.low").where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    Alternates large-star and small-star steps, so the number of rounds grows
    with the logarithm of the graph's size, not with its diameter, and loops
    until the links stand still.  A node with very many links is only ever
    reduced with a partial ``min`` and joined, never collected into one row.
    Node values may be of any type that Spark can order.  Edges with a null
    end are dropped; a self-link yields a component of one node.
    """
    edges = cut_lineage(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null"))
    links = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    mark = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x"))
    before = None
    now = links.agg(mark.alias("m")).first()["m"]
    while now != before:
        links = cut_lineage(_star_round(links))
        before, now = now, links.agg(mark.alias("m")).first()["m"]
    alone = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
