"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in
    ``links`` (a, b).

    Each round links every id's larger neighbours to the smallest id known
    around it, then the smaller ones. Rows never outgrow the links, the state
    is a stored table, and the number of rounds follows the logarithm of the
    longest chain. Ends when a round changes nothing.
    """

    def contract(edges: DataFrame, larger: bool) -> DataFrame:
        """Join each id to the smallest id next to it."""
        ways = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            ways = ways.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        joined = ways.join(least, "u")
        kept = joined.filter(F.col("v") > F.col("u")) if larger else joined.union(least.select("u", F.col("u").alias("v"), "m"))
        return kept.select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()

    # From here on a is the larger id of each link.
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = print_of(edges)
    while before[0]:
        edges = stored(contract(contract(edges, True), False), "links")
        after = print_of(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
