"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockroom.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id reachable) for every id of ``links`` (columns a, b).

    Rounds of large-star and small-star steps: every id's neighbours are tied to the smallest of them, so
    paths shorten until each component is one star. The number of rounds grows with the logarithm of the
    longest path, and no step gathers an id's neighbours in memory. A round is one short plan, as its plans
    stay in the driver's memory.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        near = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(near, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.inline(F.array(*[
            F.struct(F.col(end).alias("u"), F.col("m").alias("v")) for end in ("u", "v")]))).where("u <> v").distinct())
        sums = Observation()
        following = materialize(small.observe(sums, F.count(F.lit(1)).alias("n"), F.sum(
            F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hashes")), "links")
        discard(edges)
        edges, seen = following, sums.get
        if seen == state:
            break
        state = seen
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
