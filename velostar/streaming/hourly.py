"""Trips per hour from a stream, with hours that close and trips that come too late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar import schemas
from velostar.operators.quality import eligible_trips
from velostar.streaming.jobs import _append, _folders, _run, _trips_file
from velostar.streaming.sinks import read_keyed, upsert_batch
from velostar.streaming.sources import file_stream

HOURS = "hour_start timestamp_ntz, trips long, seconds long, timed long"
APART = "bike_id long, start_time timestamp_ntz, load_ts timestamp_ntz, hour_start timestamp_ntz, tripduration_seconds long, late boolean"


def _timed_trips(trips: DataFrame, max_delay: timedelta) -> DataFrame:
    """Eligible trips with their clock hour and whether they were loaded over ``max_delay`` after its end."""
    hour = F.to_date("start_time").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("start_time"))
    closes = F.col("hour_start") + F.lit(timedelta(hours=1) + max_delay)
    rows = eligible_trips(trips).select("bike_id", "start_time", "load_ts", hour.alias("hour_start"), "tripduration_seconds")
    return rows.withColumn("late", F.coalesce(F.col("load_ts") > closes, F.lit(True)))


def stream_hourly_trips(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_delay: timedelta = timedelta(days=7),
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count trips per hour as files arrive in load order; returns the hours so far.

    An hour closes ``max_delay`` after its end: once trips loaded later have
    arrived, it leaves the state. Late trips go to the side table
    ``output``/apart, as do those that seem to start after they were loaded,
    which would close hours too early. Both are counted from there.
    """
    stream = _timed_trips(file_stream(spark, source, schemas.TRIPS, max_files_per_trigger), max_delay)
    ahead = F.col("start_time") > F.col("load_ts")
    _append(stream.where(F.col("late") | ahead), f"{output}/apart", f"{checkpoint}/apart", trigger)

    # The watermark is a time without zone, as seconds from 1970. No hour seen so far ends over an hour after the latest load.
    seconds = F.unix_date(F.to_date("hour_start")).cast("long") * 86400 + F.hour("hour_start") * 3600
    kept_for = max_delay + timedelta(hours=1, seconds=1)
    on_time = stream.where(~F.col("late") & ~ahead).withColumn("closes_at", F.timestamp_seconds(seconds + int((max_delay + timedelta(hours=1)).total_seconds())))
    hours = on_time.withWatermark("closes_at", f"{int(kept_for.total_seconds())} seconds").groupBy("closes_at", "hour_start").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tripduration_seconds").alias("seconds"), F.count("tripduration_seconds").alias("timed")
    )
    writer = hours.drop("closes_at").writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/hours")
    _run(writer.queryName("hourly_trips").foreachBatch(upsert_batch(f"{output}/hours", ["hour_start"])), trigger)
    return hourly_trips(spark, output)


def hourly_trips(spark: SparkSession, output: str) -> DataFrame:
    """The hours that the stream has counted so far, open ones included, with their late trips."""
    counted = read_keyed(spark, f"{output}/hours", spark.createDataFrame([], HOURS).schema).withColumn("late_trips", F.lit(0).cast("long"))
    on_time = ~F.col("late")
    apart = spark.read.schema(APART).parquet(f"{output}/apart").groupBy("hour_start").agg(
        F.count_if(on_time).alias("trips"), F.sum(F.when(on_time, F.col("tripduration_seconds"))).alias("seconds"),
        F.count(F.when(on_time, F.col("tripduration_seconds"))).alias("timed"), F.count_if("late").alias("late_trips"),
    )
    total = lambda c: F.sum(c).alias(c)
    both = counted.unionByName(apart).groupBy("hour_start").agg(total("trips"), total("seconds"), total("timed"), total("late_trips"))
    return both.select("hour_start", "trips", (F.col("seconds") / F.nullif("timed", F.lit(0))).alias("avg_duration_sec"), "late_trips")


def stream_hourly_trips_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the trips of each hour from the trip table as a stream into new folders; returns all hours."""
    output, checkpoint = _folders(spark, "stream_hourly_trips")
    return stream_hourly_trips(spark, _trips_file(source_dir), output, checkpoint)
