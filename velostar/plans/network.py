"""Importance of stations in the network of trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.quality import eligible_trips, require_key
from velostar.plans.jobs import trips
from velostar.sources.store import stored


#: Rounds between two stored results.
TOGETHER = 10


def importance(trips: DataFrame, damping: float = 0.85, precision: float = 5e-4) -> DataFrame:
    """PageRank of each station on the trips between stations: ``station_id``, ``importance``.

    Trips are counted once for each pair of stations; the rounds work on these
    counts alone. Each adds what chains of one more trip bring. What stations
    without departures hold is shared out evenly, so it only scales the result,
    which is brought to a sum of 1 at the end. Chains too long to change a value
    by ``precision`` are left out.
    """
    rides = require_key(eligible_trips(trips), ["start_station_id", "end_station_id"])
    pairs = stored(rides.groupBy(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    shares = stored(pairs.join(pairs.groupBy("a").agg(F.sum("n").alias("total")), "a").select("a", "b", (damping * F.col("n") / F.col("total")).alias("share")))
    stations = stored(pairs.select(F.explode(F.array("a", "b")).alias("station_id")).distinct())
    n = stations.count()
    start = stations.select("station_id", F.lit(1.0).alias("rank"))
    ranks = start
    for done in range(1, math.ceil(math.log(precision * (1 - damping) / max(n, 1), damping)) + 1 if n else 0):
        given = ranks.join(shares, ranks["station_id"] == shares["a"]).select(F.col("b").alias("station_id"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = start.unionByName(given).groupBy("station_id").agg(F.sum("rank").alias("rank"))
        if done % TOGETHER == 0:
            ranks = stored(ranks)
    ranks = stored(ranks)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("station_id", (F.col("rank") / F.lit(total)).alias("importance"))


def station_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stations by how much of the network's riding leads to them over chained trips."""
    return importance(trips(spark, source_dir))
