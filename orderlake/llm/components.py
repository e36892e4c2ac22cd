"""Connected components of very large graphs, with distributed joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm.storage import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches (``component``), for every node of ``links(a, b)``.

    Each round hangs a node's larger neighbours on its smallest neighbour, then
    all its smaller neighbours too, until only stars are left. Every round is
    a grouped minimum and a join, so a node with very many links is no problem.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    total = _total(edges)
    while True:
        both = edges.select("v", "u").union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(least, "v").select(
            F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u"))))
            .alias("e")
        )
        edges, before = kept(small.select("e.v", "e.u").where("v <> u").distinct(), "links"), total
        total = _total(edges)
        if total == before:
            break
    stars = edges.groupBy("v").agg(F.min("u").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.select(F.col("v").alias("node"), "component").union(roots)


def _total(edges: DataFrame) -> Row:
    """The number of distinct links and a sum of their hashes, which tell whether a round changed any."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
