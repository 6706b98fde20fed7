"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.landing import land


def _nearest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node next to u, or u itself, as m.

    The minima are landed first, so that the join can split a node with very many links.
    """
    least = land(links.groupBy("u").agg(F.min("v").alias("m")), "nearest")
    return links.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour.  The
    number of rounds grows with the logarithm of the number of nodes.
    """
    links = land(links.filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = land(_nearest(both).filter("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        small = _nearest(large).select(
            F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("l")
        ).select(F.col("l.v").alias("u"), F.col("l.m").alias("v")).filter("u <> v").distinct()
        links = land(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
