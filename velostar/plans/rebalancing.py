"""Truck runs that bring stations back to half full."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar import schemas
from velostar.operators.transport import even_out
from velostar.plans.jobs import trips
from velostar.plans.staging import latest_stations
from velostar.plans.timelines import stock_changes, usable_counts
from velostar.sources.readers import read_checked


def stock_at(trips: DataFrame, counts: DataFrame, moment: datetime | str) -> DataFrame:
    """Bikes at each counted station at ``moment``: ``station_id``, ``dock_count``, ``stock``.

    The latest count up to then, plus all later changes up to and including
    ``moment``. A station holds no fewer than 0 bikes and no more than it has docks.
    """
    until = F.lit(str(moment)).cast("timestamp_ntz")
    last = usable_counts(counts.where(F.col("counted_at") <= until)).groupBy("station_id").agg(
        F.max(F.struct("counted_at", "bikes_present", "dock_count")).alias("last")
    )
    later = stock_changes(trips).where(F.col("at") <= until).join(last, "station_id").where(F.col("at") > F.col("last.counted_at"))
    changes = later.groupBy("station_id").agg(F.sum("change").alias("change"))
    stock = F.col("last.bikes_present") + F.coalesce("change", F.lit(0))
    return last.join(changes, "station_id", "left").select(
        "station_id", "last.dock_count", F.least(F.greatest(stock, F.lit(0)), F.col("last.dock_count")).cast("long").alias("stock")
    )


def surplus_bikes(trips: DataFrame, counts: DataFrame, moment: datetime | str) -> DataFrame:
    """Bikes above half of a station's docks, below 0 for missing ones: ``id``, ``lat``, ``lon``, ``surplus``.

    Stations without a count or a known place are left out.
    """
    placed = latest_stations(trips).where((F.abs("lat") <= 90) & (F.abs("lon") <= 360)).select("station_id", "lat", "lon")
    surplus = F.col("stock") - F.floor(F.col("dock_count") / 2)
    return stock_at(trips, counts, moment).join(placed, "station_id").select(F.col("station_id").alias("id"), "lat", "lon", surplus.alias("surplus"))


def plan_runs(trips: DataFrame, counts: DataFrame, moment: datetime | str) -> DataFrame:
    """Bikes to carry between stations so that as many as possible are half full, with little driving."""
    return even_out(surplus_bikes(trips, counts, moment)).select(
        F.col("giver").alias("from_station_id"), F.col("taker").alias("to_station_id"), F.col("units").alias("bikes"), "distance_km"
    )


def rebalancing_plan(spark: SparkSession, source_dir: str, plan_ts: datetime | str = "2026-06-30 00:00:00") -> DataFrame:
    """The night's truck runs: how many bikes to carry from which overfull station to which short one."""
    counts = read_checked(spark, f"{source_dir.rstrip('/')}/station_counts.parquet", schemas.STATION_COUNTS)
    return plan_runs(trips(spark, source_dir), counts, plan_ts)
