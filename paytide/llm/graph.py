"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.session import freeze


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of edges (a, b) can reach, as (node, component).

    Alternates two steps that hang every node under smaller and smaller neighbours until each
    component is a star around its smallest node. That takes a number of rounds that grows with the
    logarithm of the longest path. Each round is written to spark.checkpoint.dir. A node's
    neighbours are only ever aggregated, never gathered. Nodes without an edge are not listed.
    """
    stars = freeze(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = freeze(large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct())
