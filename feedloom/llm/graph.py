"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect neighbours to the smallest node around each node.

    A large star moves a node's larger neighbours to the smallest node it
    knows, a small star its smaller neighbours and itself. Both keep the
    components and shorten the paths.
    """
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(low, "a")
    if large:
        out = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node that has a link.

    ``links`` has the columns a and b. Alternating stars end when every node
    points straight at its root; the number of steps grows with the logarithm
    of the longest path. The nodes of the result are unique.
    """
    now = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    total = _sums(now)
    while True:
        new = stored(_star(_star(now, True), False), "links")
        new_total = _sums(new)
        if new_total == total:
            break
        now, total = new, new_total
    roots = new.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _sums(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
