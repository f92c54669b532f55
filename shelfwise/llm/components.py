"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (smallest node reachable) for each node in links (a, b).

    Alternates two star steps: each node's larger, then its smaller neighbours are linked
    to the smallest one around.  Links shrink to stars in about log(n) steps; each
    step is written to the shared folder, and only a sum returns to the driver.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = (large.join(low, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(pair(F.col("a"), F.col("m")), pair(F.col("b"), F.col("m")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.countDistinct("a")).first()
        if now == before or now[0] == now[2] and links.join(
                links.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty():
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
