"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a long, b long); component is the smallest id reachable.

    Each pass points every node at the neighbour with the smallest hashed id
    (or itself) and contracts the graph along those pointers, so the links
    shrink by a constant factor a pass, chains and stars alike.  Nothing but
    one count a pass reaches the driver."""
    links = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hops = stored(both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b")).select(
            F.col("a").alias("id"), F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("hop")), "hops")
        if found is None:
            found = hops.select("id", F.col("hop").alias("at"))
        else:
            found = found.join(hops.withColumnRenamed("id", "at"), "at", "left").select("id", F.coalesce("hop", "at").alias("at"))
        links = stored(
            links.join(hops.select(F.col("id").alias("a"), F.col("hop").alias("c")), "a")
            .join(hops.select(F.col("id").alias("b"), F.col("hop").alias("d")), "b").filter("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = stored(found, "labels")
    return found.join(found.groupBy("at").agg(F.min("id").alias("component")), "at").select("id", "component")
