"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.session import materialize


def _towards_least(links: DataFrame, *, larger: bool) -> DataFrame:
    """Replace links by links to the least neighbour.

    Every node looks at its neighbours (only those above it if ``larger``,
    only those below it otherwise) and hangs them on the least node it knows.
    The least neighbour is a grouped minimum, so a node of very many links is
    summed before the shuffle and never gathered.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if larger else joined.union(least.select("u", "u", "m"))
    return moved.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` (long), in any order and with
    repeats; links of a node to itself are ignored. Returns ``node`` and
    ``component`` for every node with a link. The two steps are repeated until
    nothing moves, which takes a number of passes in the order of the
    logarithm of the graph's size. Each pass is written to the shared folder,
    so a lost executor costs one pass at most.
    """
    spark = links.sparkSession
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize(spark, now, "components"), None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        now = materialize(spark, _towards_least(_towards_least(now, larger=True), larger=False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
