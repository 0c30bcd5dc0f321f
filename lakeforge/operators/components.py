"""Connected components of a table of links, in a number of rounds that grows with the logarithm
of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.workspace import shared_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every id that a link touches; the component is the smallest id
    reachable. Rows with a null end and links of an id with itself are ignored.

    Each round hangs every larger neighbour of an id under the smallest id in sight, then does
    the same for the smaller neighbours. Both steps are a minimum per id (combined before the
    shuffle) and one join, so an id with very many links costs linear work and adaptive
    execution may split it. Rounds are checkpointed in the session's shared folder; only a row
    count and a checksum reach the driver.
    """
    shared_root(links.sparkSession)
    ends = links.select(F.least(left, right).alias("root"), F.greatest(left, right).alias("id"))
    edges = ends.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("id") != F.col("root")))
    edges = edges.select("id", "root").distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        low = both.groupBy("id").agg(F.min("root").alias("low"))
        low = low.select("id", F.least("id", "low").alias("low"))
        larger = both.join(low, "id").where(F.col("root") > F.col("id"))
        larger = larger.select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        low = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "id").where(F.col("root") != F.col("low"))
        edges = (
            smaller.select(F.col("root").alias("id"), F.col("low").alias("root"))
            .unionByName(low.select("id", F.col("low").alias("root")))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select("id", F.col("root").alias("component"))
    return stars.unionByName(edges.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct())
