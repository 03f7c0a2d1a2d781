"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.sinks import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours to the smallest node around each node.

    With ``larger``, every node does so for its neighbours above it, else for
    those below it and itself.  Both keep the components as they are.
    """
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(lowest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node in ``links`` (a, b).

    Nodes that are the smallest of their component are left out.  The number
    of passes grows with the logarithm of the longest chain, and a pass never
    holds more links than the one before.
    """
    links = stored(links.select("a", "b").where("a != b"), "links")
    before = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
