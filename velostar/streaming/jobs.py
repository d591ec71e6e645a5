"""Structured Streaming loads of the staging tables, the trip fact and two rollups.

Every job reads source files as they arrive, keeps its progress (and, for
the rollups, its aggregation state) in a checkpoint folder, and can be
stopped and restarted at any point: a restart resumes from the last
committed batch, so no row is lost or written twice. ``trigger`` defaults to
processing everything available and then stopping; pass
``{"processingTime": "1 minute"}`` for a continuously running job.

Stateless jobs append to a Parquet file sink, whose commit log makes each
batch's files visible exactly once. The rollups keep one state row per key
(per day, per station), which grows with the key space and not with the
trips, and upsert the updated keys into a keyed table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar import schemas
from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.calendar import date_key
from velostar.functions.geo import haversine_km
from velostar.functions.labels import weather_condition
from velostar.functions.timezones import to_local
from velostar.operators.quality import eligible_trips, first_copies, valid_rows
from velostar.operators.stacking import stack_station_roles
from velostar.plans import dimensions, staging
from velostar.plans import jobs as batch_jobs
from velostar.plans.facts import trip_fact_rows
from velostar.sources.store import scratch_folder
from velostar.streaming.sinks import read_keyed, upsert_batch
from velostar.streaming.sources import file_stream

AVAILABLE_NOW = {"availableNow": True}


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    else:
        query.processAllAvailable()


def _append(df: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> None:
    _run(df.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def staged_trip_rows(trips: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """First copies with distance and local load time, in the staging stream's shape."""
    return first_copies(trips).select(
        "bike_id", "row_num", "file_name", "trip_date", "start_station_id", "end_station_id",
        F.col("tripduration_seconds").alias("tripduration_sec"),
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km"),
        "is_valid",
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
        "dup_rank",
    )


def stream_trips_staging(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    cfg: MartConfig = DEFAULT_CONFIG, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stage trips continuously; returns the staging table as committed so far."""
    stream = file_stream(spark, source, schemas.TRIPS, max_files_per_trigger)
    _append(staged_trip_rows(stream, cfg), output, checkpoint, trigger)
    return spark.read.parquet(output)


def staged_weather_rows(weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-copy weather rows with their condition label and local load time."""
    return first_copies(weather).select(
        "city_id", "weather_id", "weather_date", "time_num", "lang_index", "weather_main", "weather_desc",
        weather_condition(cfg.condition_rules, cfg.default_condition).alias("weather_condition"),
        "temp_k", "humidity_pct", "cloud_pct", "wind_speed", "is_valid",
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
    )


def stream_weather_staging(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    cfg: MartConfig = DEFAULT_CONFIG, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stage weather observations continuously; returns the staging table so far."""
    stream = file_stream(spark, source, schemas.WEATHER, max_files_per_trigger)
    _append(staged_weather_rows(stream, cfg), output, checkpoint, trigger)
    return spark.read.parquet(output)


def stream_fact_trip(
    spark: SparkSession, source: str, stations: DataFrame, user_types: DataFrame, output: str, checkpoint: str,
    cfg: MartConfig = DEFAULT_CONFIG, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the corrected trip fact continuously against stored dimensions.

    ``stations`` and ``user_types`` (the corrected rider-type dimension) are
    static tables read once per batch and broadcast within their bound.
    """
    stream = file_stream(spark, source, schemas.TRIPS, max_files_per_trigger)
    staged = first_copies(stream).select(
        "trip_date", "start_time", "stop_time", "start_station_id", "end_station_id", "user_type",
        "is_valid", "is_duplicate", "dup_rank",
        F.col("tripduration_seconds").alias("tripduration_sec"),
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km"),
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
    )
    rows = trip_fact_rows(staged, stations, user_types, cfg, corrected=True)
    _append(rows, output, checkpoint, trigger)
    return spark.read.parquet(output)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_duration_sec", T.DoubleType()),
        T.StructField("avg_distance_km", T.DoubleType()),
        T.StructField("total_distance_km", T.DoubleType()),
    ]
)


def stream_daily_rollup(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-day trip counts, durations and distances current as files arrive.

    State holds sums and counts per day, so a row arriving any time after its
    trip date updates its day, and each batch replaces the updated days.
    """
    stream = file_stream(spark, source, schemas.TRIPS, max_files_per_trigger)
    rows = eligible_trips(stream).select(
        "trip_date", "tripduration_seconds", haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("d")
    )
    per_day = rows.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("tripduration_seconds").alias("_dur"),
        F.count("tripduration_seconds").alias("_n_dur"),
        F.sum("d").alias("total_distance_km"),
        F.count("d").alias("_n_dist"),
    )
    shaped = per_day.select(
        "trip_date",
        date_key("trip_date").alias("date_key"),
        "trip_count",
        F.when(F.col("_n_dur") > 0, F.col("_dur") / F.col("_n_dur")).alias("avg_duration_sec"),
        F.when(F.col("_n_dist") > 0, F.col("total_distance_km") / F.col("_n_dist")).alias("avg_distance_km"),
        F.when(F.col("_n_dist") > 0, F.col("total_distance_km")).alias("total_distance_km"),
    )
    writer = (
        shaped.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(output, ["trip_date"]))
    )
    _run(writer, trigger)
    return read_keyed(spark, output, DAILY_SCHEMA)


STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("src_load_ts_utc", T.TimestampNTZType()),
    ]
)


def stream_station_latest(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a station table current: latest name and coordinates by load time.

    The state per station is the greatest (load time, name, lat, lon) seen, so
    a late row with an older load time never overwrites newer attributes.
    """
    stream = file_stream(spark, source, schemas.TRIPS, max_files_per_trigger)
    sightings = stack_station_roles(valid_rows(first_copies(stream)), carry=("load_ts",))
    latest = sightings.groupBy("station_id").agg(
        F.max(F.struct("load_ts", "station_name", "lat", "lon")).alias("_b")
    ).select(
        "station_id",
        F.col("_b.station_name").alias("station_name"),
        F.col("_b.lat").alias("lat"),
        F.col("_b.lon").alias("lon"),
        F.col("_b.load_ts").alias("src_load_ts_utc"),
    )
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(output, ["station_id"]))
    )
    _run(writer, trigger)
    return read_keyed(spark, output, STATION_SCHEMA)


# Runs over a source folder ------------------------------------------------------
#
# Each run streams the folder's table into a new output and checkpoint folder
# under the session's checkpoint root and returns the final table. A
# deployment passes fixed output and checkpoint folders to the functions
# above instead, so that restarts resume.


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_folder(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def _trips_file(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/bike_trips.parquet"


def stream_trips_staging_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the trip table as a file stream into new folders; returns the staged rows."""
    output, checkpoint = _folders(spark, "stream_trips_staging")
    return stream_trips_staging(spark, _trips_file(source_dir), output, checkpoint)


def stream_weather_staging_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the weather table as a file stream into new folders; returns the staged rows."""
    output, checkpoint = _folders(spark, "stream_weather_staging")
    return stream_weather_staging(spark, f"{source_dir.rstrip('/')}/city_weather.parquet", output, checkpoint)


def stream_daily_rollup_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the daily trip rollup from the trip table as a stream; returns the final rollup."""
    output, checkpoint = _folders(spark, "stream_daily_rollup")
    return stream_daily_rollup(spark, _trips_file(source_dir), output, checkpoint)


def stream_station_latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the latest attributes per station from the trip table as a stream; returns the table."""
    output, checkpoint = _folders(spark, "stream_station_latest")
    return stream_station_latest(spark, _trips_file(source_dir), output, checkpoint)


def stream_fact_trip_run(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the two dimensions from the whole trip table, store them, then stream the fact."""
    output, checkpoint = _folders(spark, "stream_fact_trip")
    ts, trips = batch_jobs.resolve_run_ts(spark, source_dir, run_ts), batch_jobs.trips(spark, source_dir)
    dims = {
        "dim_station": dimensions.dim_station(spark, staging.stg_stations(trips, ts, cfg), ts, cfg),
        "dim_user_type": dimensions.dim_user_type(spark, staging.stg_trips(trips, ts, cfg), ts, cfg, corrected=True),
    }
    stored = []
    for name, dim in dims.items():  # files of this run alone; the mart's tables stay as they are
        path = f"{output.rsplit('/', 1)[0]}/{name}"
        dim.write.parquet(path)
        stored.append(spark.read.schema(dim.schema).parquet(path))
    return stream_fact_trip(spark, _trips_file(source_dir), *stored, output, checkpoint, cfg)
