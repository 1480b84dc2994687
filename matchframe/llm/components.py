"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import checkpoint_dir


def _least(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached from it, for all nodes in ``a`` and ``b``.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to the smallest one around it, then its smaller ones.  Each step
    keeps the graph connected and brings it closer to stars, in a number of
    steps that grows with the logarithm of the number of nodes.  Minima are
    formed before links are joined, so a node with many links is no bottleneck.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least(large), "a")
        links = (small.select("b", "least").unionAll(small.select("a", "least")).toDF("a", "b")
                 .where("a <> b").distinct().checkpoint())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select("b", "b").distinct()))
