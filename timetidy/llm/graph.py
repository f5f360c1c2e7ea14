"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timetidy.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``. The result has ``node`` and ``component``
    for every node with a link to another one. Each round points neighbours at the smallest node
    around them, first those above a node and then those below, until nothing changes; a round's
    table is never larger than the links, and a hub's neighbours are joined, never gathered.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.distinct(), "links")
    mark = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        upper = upper.distinct()
        low = upper.groupBy("a").agg(F.min("b").alias("m"))
        joined = upper.join(low, "a")
        pairs = stored(
            joined.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
            .select(F.col("x.a").alias("a"), F.col("x.m").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = found
