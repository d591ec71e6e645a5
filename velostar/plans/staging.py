"""Staging datasets: conformed first copies, stations and daily rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.geo import haversine_km
from velostar.functions.keys import composite_key
from velostar.functions.labels import weather_condition
from velostar.functions.timezones import to_local
from velostar.operators.audit import audit_columns, with_audit
from velostar.operators.latest import latest_by
from velostar.operators.lookups import bounded_broadcast
from velostar.operators.quality import first_copies, unflagged_rows, valid_rows
from velostar.operators.rollups import WEATHER_MEANS, condition_means, day_weather_summary, trips_by_day, weather_by_day
from velostar.operators.stacking import stack_station_roles

TRIP_HEAD = (
    "bike_id", "row_num", "trip_date", "start_time", "stop_time",
    "start_station_id", "start_station_name", "start_lat", "start_lng",
    "end_station_id", "end_station_name", "end_lat", "end_lng",
    "user_type", "birth_year", "gender",
)
WEATHER_HEAD = (
    "city_id", "weather_id", "weather_date", "time_num", "city_name", "city_findname",
    "country", "city_lat", "city_lon", "city_zoom", "weather_main", "weather_desc", "weather_icon",
)
WEATHER_MEASURES = (
    "temp_k", "temp_min_k", "temp_max_k", "humidity_pct", "pressure_hpa", "cloud_pct",
    "wind_speed", "wind_deg", "lang_index", "lang_abbr", "lang_link", "lang_value",
)
FLAG_TAIL = ("row_hash", "dup_count", "is_duplicate", "dup_rank", "raw_record")


def stg_trips(trips: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-copy trips with distance and UTC and local source and build times.

    Invalid rows and exact repeats stay; only ``dup_rank = 1`` is required.
    """
    return first_copies(trips).select(
        *TRIP_HEAD,
        F.col("tripduration_seconds").alias("tripduration_sec"),
        "duration_seconds_calc",
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km"),
        "is_valid",
        "error_reason",
        "file_name",
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
        *audit_columns("stg", run_ts, cfg.zone),
        *FLAG_TAIL,
    )


def stg_weather(weather: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-copy weather rows with a condition label and UTC and local times.

    Invalid rows, repeats and every language row stay.
    """
    return first_copies(weather).select(
        *WEATHER_HEAD,
        weather_condition(cfg.condition_rules, cfg.default_condition).alias("weather_condition"),
        *WEATHER_MEASURES,
        "is_valid",
        "error_reason",
        "file_name",
        F.col("load_ts").alias("src_load_ts_utc"),
        to_local("load_ts", cfg.zone).alias("src_load_ts_nz"),
        *audit_columns("stg", run_ts, cfg.zone),
        *FLAG_TAIL,
    )


def station_observations(trips: DataFrame) -> DataFrame:
    """Start and end stations of valid first-copy trips as one list of sightings."""
    eligible = valid_rows(first_copies(trips))
    return stack_station_roles(eligible, carry=("load_ts",), with_role=True)


def latest_stations(trips: DataFrame) -> DataFrame:
    """One row per station of valid first-copy trips with its latest attributes.

    Name, latitude and longitude come from the sighting with the latest load
    time, ties to the greatest (name, lat, lon) with NULL lowest.
    """
    sightings = stack_station_roles(valid_rows(first_copies(trips)), carry=("load_ts",))
    return latest_by(sightings, ["station_id"], "load_ts", ["station_name", "lat", "lon"]).withColumnRenamed(
        "load_ts", "src_load_ts_utc"
    )


def stg_stations(trips: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Station staging: latest attributes per station with UTC and local times."""
    latest = latest_stations(trips).withColumn("src_load_ts_nz", to_local("src_load_ts_utc", cfg.zone))
    return with_audit(latest, "stg", run_ts, cfg.zone).select(
        "station_id", "station_name", "lat", "lon",
        "src_load_ts_utc", "src_load_ts_nz", "stg_load_ts_utc", "stg_load_ts_nz",
    )


def daily_trips(staged_trips: DataFrame) -> DataFrame:
    """Per trip day, the rollup of valid, unflagged staged trips."""
    return trips_by_day(unflagged_rows(valid_rows(staged_trips)))


def stg_trips_daily(
    staged_trips: DataFrame,
    staged_weather: DataFrame,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> DataFrame:
    """Daily trips beside the daily weather of valid rows, joined by date key.

    By default weather is grouped by day and upper-cased condition, so a day
    with several conditions repeats its trip measures once per condition.
    ``corrected`` summarises each day's weather once (dominant condition),
    giving exactly one row per trip day. A day without weather keeps one row
    with NULL weather columns.
    """
    return with_day_weather(daily_trips(staged_trips), staged_weather, run_ts, cfg, corrected)


def with_day_weather(
    td: DataFrame, staged_weather: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG, corrected: bool = False
) -> DataFrame:
    """The daily trip rollup ``td`` beside the weather of its days."""
    valid_weather = valid_rows(staged_weather)
    wd = day_weather_summary(valid_weather) if corrected else weather_by_day(valid_weather)
    wd = wd.select(
        F.col("date_key").alias("_wd_key"),
        "weather_condition", "city_id", "weather_id",
        *[out for _, out in WEATHER_MEANS],
        "src_load_ts_utc", "src_load_ts_nz",
    )
    joined = td.join(wd, td["date_key"] == wd["_wd_key"], "left")
    out = joined.select(
        "date_key", "trip_date", "weather_condition", "city_id", "weather_id",
        "trip_count", "avg_duration_sec", "avg_distance_km", "total_distance_km",
        *[out for _, out in WEATHER_MEANS],
        "src_load_ts_utc", "src_load_ts_nz",
    )
    return with_audit(out, "stg", run_ts, cfg.zone)


def attach_calendar(df: DataFrame, calendar: DataFrame, date_col: str, max_rows: int) -> DataFrame:
    """Inner-join the calendar on ``date_col = date_day``, adding its ``date_key``.

    Dates outside the calendar drop out. The calendar is broadcast when its
    row count is within ``max_rows``.
    """
    cal = bounded_broadcast(calendar.select(F.col("date_day").alias("_cal_day"), F.col("date_key").alias("_cal_key")), max_rows)
    return df.join(cal, df[date_col] == cal["_cal_day"], "inner").drop("_cal_day")


def stg_trips_daily_weather(
    daily: DataFrame,
    staged_weather: DataFrame,
    calendar: DataFrame,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Each daily row paired with every condition seen that day, within the calendar.

    ``daily`` is ``stg_trips_daily`` (n rows per day, giving n x m rows for m
    conditions) or, for the corrected form, the one-row-per-day trip rollup.
    Weather means span all first-copy rows, valid or not, per title-case
    condition.
    """
    w = condition_means(staged_weather).withColumnRenamed("weather_date", "_w_date")
    t = daily.select("trip_date", "trip_count", "avg_duration_sec", "total_distance_km", "avg_distance_km")
    paired = t.join(w, t["trip_date"] == w["_w_date"], "inner")
    paired = attach_calendar(paired, calendar, "trip_date", cfg.max_broadcast_rows)
    out = paired.select(
        composite_key(F.col("trip_date"), F.col("weather_condition")).alias("date_weather_sk"),
        F.col("_cal_key").alias("date_key"),
        "trip_date", "weather_condition",
        "trip_count", "avg_duration_sec", "total_distance_km", "avg_distance_km",
        *[out for _, out in WEATHER_MEANS],
    )
    return with_audit(out, "stg", run_ts, cfg.zone)
