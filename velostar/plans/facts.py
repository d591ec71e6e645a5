"""Facts: one row per eligible trip, and the daily trip-and-weather fact.

The trip fact is a scan of the staged trips with broadcast lookups of the
stored dimensions, so the trip rows are never shuffled. The daily fact works
on rows that are already one per day (or per day and condition).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, UNKNOWN_ID, UNKNOWN_TEXT, MartConfig
from velostar.functions.calendar import date_key
from velostar.functions.keys import literal_key
from velostar.functions.labels import corrected_user_type_form, fact_user_type_form
from velostar.operators.audit import audit_columns
from velostar.operators.incremental import rows_after
from velostar.operators.lookups import bounded_broadcast, lookup_key
from velostar.operators.quality import unflagged_rows, valid_rows
from velostar.operators.rollups import WEATHER_MEANS
from velostar.plans.dimensions import weather_latest_variant

# Inside each stored month folder, trip fact rows are sorted by day.
FACT_TRIP_SORT = ("date_key",)


def fact_trip_layout() -> dict[str, Column]:
    """Partition column of the stored trip fact: ``trip_month`` (yyyymm) from ``date_key``.

    A month folder holds a size that suits both small and very large loads
    (a day per folder leaves thousands of tiny folders on small ones), and
    date-bounded reads prune months, then days through row-group statistics.
    """
    return {"trip_month": (F.col("date_key") / F.lit(100)).cast("int")}


FACT_TRIP_MEASURES = (
    "trip_date", "start_time", "stop_time", "tripduration_sec", "distance_km", "src_load_ts_utc", "src_load_ts_nz",
)


def trip_fact_rows(
    staged_trips: DataFrame,
    stations: DataFrame,
    user_types: DataFrame,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> DataFrame:
    """Keys and measures of valid, unflagged staged trips, without build times.

    A NULL or unmatched station gets the hash of ``-1`` by default (a key no
    dimension row has) and the unknown station's key when ``corrected``. The
    rider type is looked up upper-cased and untrimmed by default, and in the
    dimension's own normal form when ``corrected``.
    """
    trips = unflagged_rows(valid_rows(staged_trips))
    station_side = bounded_broadcast(stations.select("station_id", "station_sk"), cfg.max_broadcast_rows)
    user_side = bounded_broadcast(user_types.select("user_type", "user_type_sk"), cfg.max_broadcast_rows)
    missing_station = literal_key(UNKNOWN_TEXT if corrected else str(UNKNOWN_ID))
    user_form = corrected_user_type_form("user_type") if corrected else fact_user_type_form("user_type")
    keyed = lookup_key(trips, station_side, F.col("start_station_id"), "station_id", "station_sk", "start_station_sk", missing_station)
    keyed = lookup_key(keyed, station_side, F.col("end_station_id"), "station_id", "station_sk", "end_station_sk", missing_station)
    keyed = lookup_key(keyed, user_side, user_form, "user_type", "user_type_sk", "user_type_sk", literal_key(UNKNOWN_TEXT))
    return keyed.select(
        date_key("trip_date").alias("date_key"), "start_station_sk", "end_station_sk", "user_type_sk", *FACT_TRIP_MEASURES
    )


def fact_trip(
    staged_trips: DataFrame,
    stations: DataFrame,
    user_types: DataFrame,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> DataFrame:
    """The trip fact: eligible trips with keys, measures and build times."""
    rows = trip_fact_rows(staged_trips, stations, user_types, cfg, corrected)
    return rows.select("*", *audit_columns("fact", run_ts, cfg.zone))


def trips_loaded_after(fact_rows: DataFrame, mark_ts: datetime | str) -> DataFrame:
    """Fact rows whose source load time is strictly after ``mark_ts``."""
    return rows_after(fact_rows, "src_load_ts_utc", mark_ts)


def fact_trips_daily(
    daily: DataFrame,
    weather_dim: DataFrame,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> DataFrame:
    """Daily rows with a weather key.

    By default every dimension row sharing the day's ``weather_id`` is joined,
    so an id with k variants gives k rows. ``corrected`` looks up only the
    variant loaded last per id, giving one row per daily row. A NULL or
    unmatched id gets the hash of ``-1``.
    """
    if corrected:
        side = weather_latest_variant(weather_dim).select("weather_id", "weather_sk")
    else:
        side = weather_dim.select("weather_id", "weather_sk")
    keyed = lookup_key(daily, side, F.col("weather_id"), "weather_id", "weather_sk", "weather_sk", literal_key(str(UNKNOWN_ID)))
    return keyed.select(
        "date_key", "weather_sk", "trip_date",
        "trip_count", "avg_duration_sec", "avg_distance_km", "total_distance_km",
        *[out for _, out in WEATHER_MEANS],
        "src_load_ts_utc", "src_load_ts_nz",
        *audit_columns("fact", run_ts, cfg.zone),
    )
