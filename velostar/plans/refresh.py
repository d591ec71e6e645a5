"""Bring the stored corrected star schema up to date with newly loaded rows.

Only rows loaded after a mark are read from the trips. They change the members
of the dimensions that they mention, are appended to the trip fact, and have
the rows of their days in the daily fact computed anew. Dimensions come first,
so that the facts' keys always resolve. A run that stops can be repeated with
the same mark: merged members are merged again, and trips that the fact already
holds are not appended twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, UNKNOWN_ID, UNKNOWN_TEXT, MartConfig
from velostar.operators.audit import audit_columns
from velostar.operators.incremental import rows_after, upsert_by_key
from velostar.operators.lookups import bounded_broadcast
from velostar.operators.quality import eligible_trips, first_copies, valid_rows
from velostar.operators.rollups import trips_by_day
from velostar.plans import calendar, dimensions, facts, staging
from velostar.sources.store import MART, Warehouse, stored, table_location, write_partitioned

#: Key of each table that is merged, and the columns whose change counts as an update.
MERGED = {
    "dim_date": ("date_day", ()),
    "dim_station": ("station_id", ("src_load_ts_utc",)),
    "dim_user_type": ("user_type", ()),
    "dim_city": ("city_id", ("src_load_ts_utc",)),
    "dim_weather": ("weather_sk", ("src_load_ts_utc",)),
    "fact_trips_daily": ("trip_date", ("src_load_ts_utc", "trip_count")),
}
REPORT = "dataset string, rows_before long, rows_added long, rows_updated long, rows_after long"


def known(table: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``incoming`` without the unknown member, which a stored dimension already has."""
    unknown = {"station_id": UNKNOWN_ID, "city_id": UNKNOWN_ID, "user_type": UNKNOWN_TEXT}
    if key == "weather_sk":
        incoming = incoming.where(F.col("weather_id") != UNKNOWN_ID)
    elif key in unknown:
        incoming = incoming.where(F.col(key) != unknown[key])
    return incoming.select(*table.columns)


def merge(warehouse: Warehouse, name: str, existing: DataFrame, incoming: DataFrame) -> tuple[str, int, int, int, int]:
    """Put ``incoming`` rows into the stored table ``name`` by its key; returns the table's line of the report."""
    key, watched = MERGED[name]
    incoming = stored(known(existing, incoming, key))
    before = F.struct(F.lit(True).alias("there"), *(F.col(c) for c in watched)).alias("before")
    compared = incoming.alias("i").join(existing.select(F.col(key).alias("key"), before), F.col(f"i.{key}").eqNullSafe(F.col("key")), "left")
    differs = F.lit(False)
    for column in watched:
        differs = differs | ~F.col(f"i.{column}").eqNullSafe(F.col(f"before.{column}"))
    there = F.col("before.there").isNotNull()
    added, updated, rows = *compared.agg(F.count_if(~there), F.count_if(there & differs)).first(), existing.count()
    if not incoming.isEmpty():
        warehouse.replace(upsert_by_key(existing, incoming, [key]), MART, name)
    return name, rows, added, updated, rows + added


def append_trips(spark: SparkSession, rows: DataFrame, mark: str, run_ts: datetime | str, cfg: MartConfig) -> tuple[str, int, int, int, int]:
    """Append trips loaded after ``mark`` to the stored trip fact, except those that a stopped run left there."""
    name = f"{MART}.fact_trip"
    fact = spark.table(name)
    before = fact.count()
    content = [c for c in rows.columns if not c.startswith("fact_load_ts")]
    there = rows_after(fact, "src_load_ts_utc", mark).select(*content)
    if not there.isEmpty():
        rows = rows.select(*content).exceptAll(there).select("*", *audit_columns("fact", run_ts, cfg.zone))
    rows = stored(rows)
    if not rows.isEmpty():
        write_partitioned(rows, table_location(spark, name), "append", facts.fact_trip_layout(), facts.FACT_TRIP_SORT)
        spark.catalog.refreshTable(name)
    return "fact_trip", before, (added := rows.count()), 0, before + added


def days_anew(spark: SparkSession, new_trips: DataFrame, new_weather: DataFrame, weather: DataFrame, run_ts: str, cfg: MartConfig) -> DataFrame:
    """The daily fact's rows for all days that new trips or new weather touch.

    Trips come from the stored fact, of which only the months of these days are read.
    """
    days = stored(eligible_trips(new_trips).select("trip_date").union(valid_rows(first_copies(new_weather)).select("weather_date")).distinct())
    touched = bounded_broadcast(days.withColumnRenamed("trip_date", "day"), cfg.max_broadcast_rows)
    months = [row[0] for row in days.select(F.year("trip_date") * 100 + F.month("trip_date")).distinct().collect()]  # one number for each month
    rides = spark.table(f"{MART}.fact_trip").where(F.col("trip_month").isin([m for m in months if m]) | F.col("trip_month").isNull())
    rollup = trips_by_day(rides.join(touched, F.col("trip_date").eqNullSafe(F.col("day")), "left_semi"))
    seen = weather.join(touched, F.col("weather_date") == F.col("day"), "left_semi")
    daily = staging.with_day_weather(rollup, staging.stg_weather(seen, run_ts, cfg), run_ts, cfg, corrected=True)
    return facts.fact_trips_daily(daily, spark.table(f"{MART}.dim_weather"), run_ts, cfg, corrected=True)


def with_latest_variants(daily: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """The stored daily fact with the key of each weather id's variant that is now the latest."""
    latest = dimensions.weather_latest_variant(weather_dim).select("weather_id", F.col("weather_sk").alias("newest"))
    keys = weather_dim.select("weather_sk", "weather_id").join(latest, "weather_id").select("weather_sk", "newest")
    return daily.join(keys, "weather_sk", "left").withColumn("weather_sk", F.coalesce("newest", "weather_sk")).select(*daily.columns)


def refresh_mart(
    spark: SparkSession, trips: DataFrame, weather: DataFrame, warehouse: Warehouse, mark: datetime | str, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Update the corrected mart stored in layer ``MART`` with the rows of both sources loaded after ``mark``.

    The mart must hold all other rows. Afterwards each table equals that of a
    full build, apart from build times. Returns one row per table: its rows
    before and after, those with new keys, and those whose source time or trip
    count changed. Unknown members are never counted.
    """
    mark = mark if isinstance(mark, str) else mark.isoformat(sep=" ")
    new_trips, new_weather = rows_after(trips, "load_ts", mark), rows_after(weather, "load_ts", mark)
    staged, observed = staging.stg_trips(new_trips, run_ts, cfg), staging.stg_weather(new_weather, run_ts, cfg)
    table = lambda name: spark.table(f"{MART}.{name}")
    last_day = table("dim_date").agg(F.max("date_day")).first()[0]
    days = calendar.stg_date(spark, run_ts, cfg)
    members = {
        "dim_date": days if last_day is None else days.where(F.col("date_day") > F.lit(last_day)),
        "dim_station": dimensions.dim_station(spark, staging.stg_stations(new_trips, run_ts, cfg), run_ts, cfg),
        "dim_user_type": dimensions.dim_user_type(spark, staged, run_ts, cfg, corrected=True),
        "dim_city": dimensions.dim_city(spark, observed, run_ts, cfg, corrected=True),
        "dim_weather": dimensions.dim_weather(spark, observed, run_ts, cfg),
    }
    report = [merge(warehouse, name, table(name), incoming) for name, incoming in members.items()]
    new_facts = facts.fact_trip(staged, table("dim_station"), table("dim_user_type"), run_ts, cfg, corrected=True)
    report.append(append_trips(spark, new_facts, mark, run_ts, cfg))
    current = with_latest_variants(table("fact_trips_daily"), table("dim_weather"))
    report.append(merge(warehouse, "fact_trips_daily", current, days_anew(spark, new_trips, new_weather, weather, run_ts, cfg)))
    return spark.createDataFrame(report, REPORT)
