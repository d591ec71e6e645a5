"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the least of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: ``node``, ``root``.

    ``links`` has two columns of one comparable type without nulls. Each round
    hangs larger neighbours, then smaller ones, on the least neighbour, until
    every component is a star. Rounds grow with the logarithm of the size.
    Repeated links are allowed; links of a node to itself are ignored.
    """
    a, b = links.columns
    stars = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = state
        both = stars.union(stars.select("b", "a")).where("a != b")
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_nearest(large), "a")
        stars = stored(
            small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct()
        )
