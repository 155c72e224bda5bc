"""Connected components of a graph held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item can reach: ``item``, ``component``.

    ``links`` has a pair of integer items per row, in its first two columns; direction, repeats and
    links of an item to itself don't matter.  Items without a link to another have no row.

    Each round re-links the neighbours of every item to the smallest of them, first the larger ones and
    then the smaller ones, until all links lead straight to the smallest item of their component.  The
    number of links never grows, and the rounds grow with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.select(F.greatest(a, b).alias("item"), F.least(a, b).alias("to")).where("item > to").distinct()
    pairs, seen = stored(pairs, "links"), None
    while True:
        state = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("item", "to"))).first())
        if state == seen or not state[0]:
            return pairs.select("item", F.col("to").alias("component")).union(
                pairs.select("to", "to").distinct())
        seen = state
        both = pairs.union(pairs.select("to", "item"))
        lowest = both.groupBy("item").agg(F.least(F.col("item"), F.min("to")).alias("low"))
        larger = both.join(lowest, "item").where("to > item").select(F.col("to").alias("item"), F.col("low").alias("to"))
        lowest = larger.groupBy("item").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "item").select(F.explode(F.array("item", "to")).alias("item"), F.col("low").alias("to"))
        pairs = stored(smaller.where("item > to").distinct(), "links")
