"""Dimensions: station, rider type, city and weather kind, with unknown members.

Keys are SHA-256 hex of the business key as text. Every dimension is built
from an aggregation of its staging input, so the dimension is small (it
grows with the number of stations, types, cities and weather kinds, not with
the number of trips) and its build shuffles only partial aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, UNKNOWN_ID, UNKNOWN_TEXT, MartConfig
from velostar.functions.keys import composite_key, literal_key, text_key
from velostar.functions.labels import corrected_user_type_form, dim_user_type_form
from velostar.functions.timezones import run_ts_literal, to_local
from velostar.operators.audit import with_audit
from velostar.operators.latest import top_per_key
from velostar.operators.lookups import keep_latest_per_key, with_unknown
from velostar.operators.quality import first_copies, require_key, valid_rows
from velostar.operators.stacking import stack_station_roles

CITY_ATTRS = ("city_id", "city_name", "city_findname", "country", "city_lat", "city_lon", "city_zoom")
WEATHER_ATTRS = ("weather_id", "weather_main", "weather_desc", "weather_icon", "weather_condition")


def dim_station(spark: SparkSession, stations: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per station of ``stg_stations``, plus the unknown member.

    ``stations`` is already one row per id, so it is keyed, not regrouped.
    """
    real = require_key(stations, ["station_id"]).select(
        text_key(F.col("station_id").cast("bigint")).alias("station_sk"),
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("station_name").cast("string").alias("station_name"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        "src_load_ts_utc",
        "src_load_ts_nz",
    )
    real = with_audit(real, "dim", run_ts, cfg.zone)
    ts = run_ts_literal(run_ts)
    return with_unknown(
        spark,
        real,
        {
            "station_sk": literal_key(UNKNOWN_TEXT),
            "station_id": F.lit(UNKNOWN_ID),
            "station_name": F.lit(UNKNOWN_TEXT),
            "dim_load_ts_utc": ts,
            "dim_load_ts_nz": to_local(ts, cfg.zone),
        },
    )


def dim_station_history(trips: DataFrame) -> DataFrame:
    """One row per period in which a station kept its name and place.

    A station's state on a day is the (name, lat, lon) that most of its trip
    ends show, on a tie the greatest. Names are compared trimmed and in upper
    case. Sightings are counted per state before any window, which sees one
    row per station and day. A period lasts until the day before the next one.
    """
    sightings = stack_station_roles(require_key(valid_rows(first_copies(trips)), ["trip_date"]), carry=("trip_date",))
    named = require_key(sightings, ["station_name", "lat", "lon"]).withColumn("station_name", F.upper(F.trim("station_name", F.lit(" "))))
    seen = named.groupBy("station_id", "trip_date", "station_name", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    days = seen.groupBy("station_id", "trip_date").agg(F.max(F.struct("n", "station_name", "lat", "lon")).alias("best")).select(
        "station_id", "trip_date", F.struct("best.station_name", "best.lat", "best.lon").alias("state")
    )
    in_order = Window.partitionBy("station_id").orderBy("trip_date")
    starts = days.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead("trip_date").over(in_order)
    return starts.select(
        text_key("station_id").alias("station_sk"), "station_id", "state.station_name", "state.lat", "state.lon",
        F.col("trip_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
    )


def dim_user_type(
    spark: SparkSession, staged_trips: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG, corrected: bool = False
) -> DataFrame:
    """One row per distinct normal form of the rider type of first-copy trips.

    By default the form is trimmed and case is kept, and no unknown row is
    added. ``corrected`` upper-cases the form and always holds ``UNKNOWN``.
    """
    form = corrected_user_type_form("user_type") if corrected else dim_user_type_form("user_type")
    forms = staged_trips.select(form.alias("user_type"))
    if corrected:
        forms = forms.unionByName(spark.range(1).select(F.lit(UNKNOWN_TEXT).alias("user_type")))
    forms = forms.distinct()
    keyed = forms.select(text_key("user_type").alias("user_type_sk"), "user_type")
    return with_audit(keyed, "dim", run_ts, cfg.zone)


def city_variants(staged_weather: DataFrame) -> DataFrame:
    """Distinct city attribute combinations with their latest load times."""
    return (
        require_key(staged_weather, ["city_id"])
        .groupBy(*CITY_ATTRS)
        .agg(F.max("src_load_ts_utc").alias("src_load_ts_utc"), F.max("src_load_ts_nz").alias("src_load_ts_nz"))
    )


def dim_city(
    spark: SparkSession, staged_weather: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG, corrected: bool = False
) -> DataFrame:
    """City dimension keyed by a hash of ``city_id``, plus the unknown member.

    By default there is one row per distinct combination of the seven city
    attributes, so a city whose attributes changed has several rows sharing
    one key. ``corrected`` keeps per id the combination loaded last.
    """
    variants = city_variants(staged_weather)
    if corrected:
        variants = keep_latest_per_key(variants, ["city_id"], [F.col("src_load_ts_utc")])
    real = variants.select(text_key("city_id").alias("city_sk"), *CITY_ATTRS, "src_load_ts_utc", "src_load_ts_nz")
    real = with_audit(real, "dim", run_ts, cfg.zone)
    ts = run_ts_literal(run_ts)
    local = to_local(ts, cfg.zone)
    return with_unknown(
        spark,
        real,
        {
            "city_sk": literal_key(str(UNKNOWN_ID)),
            "city_id": F.lit(UNKNOWN_ID),
            "city_name": F.lit("Unknown"),
            "city_findname": F.lit("Unknown"),
            "country": F.lit("Unknown"),
            "src_load_ts_utc": ts,
            "src_load_ts_nz": local,
            "dim_load_ts_utc": ts,
            "dim_load_ts_nz": local,
        },
    )


def dim_weather(spark: SparkSession, staged_weather: DataFrame, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weather-kind dimension: one row per hash of id, main and description.

    Variants are grouped by id, main, description, icon and condition with
    their latest load times; per key the latest UTC load time wins, then the
    latest local time, the greatest icon and the greatest condition, NULL
    first in each descending order. Plus the unknown member.
    """
    variants = (
        require_key(staged_weather, ["weather_id"])
        .groupBy(*WEATHER_ATTRS)
        .agg(F.max("src_load_ts_utc").alias("src_load_ts_utc"), F.max("src_load_ts_nz").alias("src_load_ts_nz"))
        .withColumn("weather_sk", composite_key("weather_id", "weather_main", "weather_desc"))
    )
    order = [
        F.col(c).desc_nulls_first()
        for c in ("src_load_ts_utc", "src_load_ts_nz", "weather_icon", "weather_condition", "weather_main", "weather_desc")
    ]
    kept = top_per_key(variants, ["weather_sk"], order).select("weather_sk", *WEATHER_ATTRS, "src_load_ts_utc", "src_load_ts_nz")
    real = with_audit(kept, "dim", run_ts, cfg.zone)
    ts = run_ts_literal(run_ts)
    return with_unknown(
        spark,
        real,
        {
            "weather_sk": literal_key(str(UNKNOWN_ID)),
            "weather_id": F.lit(UNKNOWN_ID),
            "weather_main": F.lit("Unknown"),
            "weather_desc": F.lit("Unknown"),
            "weather_condition": F.lit("Unknown"),
            "dim_load_ts_utc": ts,
            "dim_load_ts_nz": to_local(ts, cfg.zone),
        },
    )


def weather_latest_variant(weather_dim: DataFrame) -> DataFrame:
    """Per weather id of the dimension (unknown row excluded), the variant loaded last.

    Ties on the load time go to the greatest ``weather_sk``; NULL times rank
    lowest. ``variants`` counts the dimension rows of the id.
    """
    real = weather_dim.where(F.col("weather_id") != UNKNOWN_ID)
    best = F.max(F.struct("src_load_ts_utc", "weather_sk", "weather_main", "weather_desc")).alias("_b")
    return real.groupBy("weather_id").agg(best, F.count(F.lit(1)).alias("variants")).select(
        "weather_id",
        F.col("_b.weather_sk").alias("weather_sk"),
        F.col("_b.weather_main").alias("weather_main"),
        F.col("_b.weather_desc").alias("weather_desc"),
        "variants",
    )
