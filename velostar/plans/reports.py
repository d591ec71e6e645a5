"""Wide and summed-up reports over the corrected trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.labels import corrected_user_type_form
from velostar.operators.lookups import bounded_broadcast
from velostar.operators.quality import eligible_trips
from velostar.plans import calendar, dimensions, facts, staging
from velostar.plans.jobs import resolve_run_ts, trips, weather
from velostar.sources.store import MART, Warehouse, scratch_folder, stored


def flat_trips(fact: DataFrame, days: DataFrame, stations: DataFrame, user_types: DataFrame, daily: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """The rows of the corrected trip fact with what their keys stand for, and the weather of their date.

    Each of the other tables has one row per key, so no trip is lost or repeated.
    """
    side = lambda df, **columns: bounded_broadcast(df.select(*(F.col(c).alias(name) for name, c in columns.items())), max_broadcast_rows)
    return (
        fact.join(side(days, trip_date="date_day", is_weekend="is_weekend", fiscal_year="fiscal_year", fiscal_quarter="fiscal_quarter"), "trip_date", "left")
        .join(side(stations, start_station_sk="station_sk", start_station_name="station_name"), "start_station_sk", "left")
        .join(side(stations, end_station_sk="station_sk", end_station_name="station_name"), "end_station_sk", "left")
        .join(side(user_types, user_type_sk="user_type_sk", user_type="user_type"), "user_type_sk", "left")
        .join(side(daily, trip_date="trip_date", weather_condition="weather_condition", avg_temp_k="avg_temp_k"), "trip_date", "left")
        .select(
            "trip_date", "is_weekend", "fiscal_year", "fiscal_quarter", "start_time", "stop_time", "start_station_name", "end_station_name",
            "user_type", "weather_condition", "avg_temp_k", "tripduration_sec", "distance_km",
        )
    )


def subtotals(trips: DataFrame) -> DataFrame:
    """Trips, bikes and mean duration for every combination of month, rider type and start station, and all their subtotals.

    Trips are first counted per bike within each combination, so that only
    these counts are repeated for the eight groupings.
    """
    per_bike = eligible_trips(trips).groupBy(
        F.trunc("trip_date", "month").alias("month"), corrected_user_type_form("user_type").alias("user_type"), "start_station_id", "bike_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("tripduration_seconds").alias("seconds"), F.count("tripduration_seconds").alias("timed"))
    groups = per_bike.cube("month", "user_type", "start_station_id")
    by = {"by_month": "month", "by_user_type": "user_type", "by_station": "start_station_id"}
    totals = groups.agg(
        *((F.grouping(c) == 0).alias(flag) for flag, c in by.items()),
        F.sum("n").alias("trips"), F.countDistinct("bike_id").alias("bikes"), (F.sum("seconds") / F.nullif(F.sum("timed"), F.lit(0))).alias("avg_duration_sec"),
    )
    return totals.where("trips > 0").select(*by, "month", "user_type", "start_station_id", "trips", "bikes", "avg_duration_sec")


def trip_report(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None) -> DataFrame:
    """Store one flat table for analysts: every trip with its calendar, station names, rider type and the day's weather."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    source = trips(spark, source_dir)
    staged, observed = staging.stg_trips(source, ts, cfg), staging.stg_weather(weather(spark, source_dir), ts, cfg)
    days = stored(calendar.stg_date(spark, ts, cfg))
    stations = stored(dimensions.dim_station(spark, staging.stg_stations(source, ts, cfg), ts, cfg))
    user_types = stored(dimensions.dim_user_type(spark, staged, ts, cfg, corrected=True))
    daily = stored(staging.stg_trips_daily(staged, observed, ts, cfg, corrected=True))
    fact = facts.fact_trip(staged, stations, user_types, ts, cfg, corrected=True)
    report = flat_trips(fact, days, stations, user_types, daily, cfg.max_broadcast_rows)
    return Warehouse(spark, root or scratch_folder(spark, "report")).replace(report, MART, "trip_report")


def trip_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, bikes used and mean duration by month, rider type and start station, with every subtotal and the grand total."""
    return subtotals(trips(spark, source_dir))
