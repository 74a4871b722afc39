"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    tied = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has the columns a and b (long). Each round ties nodes to smaller
    ones, first those above a node, then those below it, and ends when no link
    changes: every component is then a star around its smallest node. Rounds
    grow with the logarithm of the largest component. No node's neighbours are
    ever gathered: minima are taken before rows move.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = materialize(_small_star(_large_star(links)), "links")
