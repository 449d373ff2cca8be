"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from deckmart.llm.staging import staged


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Each node ``a`` of (a, b) with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Map every linked ``node`` to the smallest node of its component, ``root``.

    ``links`` has the columns (a, b).  Every round hangs all neighbours below their
    smallest common neighbour, first the larger and then the smaller ones, until only
    stars are left.  All steps are aggregations and joins on written tables, so neither
    links nor nodes meet in one task or on the driver.
    """
    links = staged(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = staged(both.join(_neighbour_minimum(both), "a").filter("b > a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = _neighbour_minimum(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(small.unionByName(low.select("a", F.col("low").alias("b")))
                       .filter("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
