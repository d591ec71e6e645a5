"""Jobs over moments in time: weather when a trip starts, stations running empty or full, and bikes on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar import schemas
from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.labels import weather_condition
from velostar.operators.quality import eligible_trips, first_copies, require_key, valid_rows
from velostar.operators.timeline import with_latest
from velostar.plans.jobs import trips, weather
from velostar.sources.readers import read_checked

EPOCH = "1970-01-01 00:00:00"
#: Unix seconds that a timestamp can show: the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def observations(weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per moment at which the weather was observed: ``observed_at``, ``city_id``, ``weather_condition``, ``temp_k``.

    The rows of an observation, one per language, share a temperature. Of their
    conditions the first in the order of the rules counts, the default last. Of
    several cities at one moment, the one with the smallest id counts.
    """
    labels = [label for label, _ in cfg.condition_rules] + [cfg.default_condition]
    label = weather_condition(cfg.condition_rules, cfg.default_condition)
    seen = require_key(valid_rows(first_copies(weather)), ["city_id", "time_num"]).where(F.col("time_num").between(FIRST_SECOND, LAST_SECOND))
    rank = F.array_position(F.array(*map(F.lit, labels)), label)
    cities = seen.groupBy("city_id", "time_num").agg(F.min(rank).alias("rank"), F.max("temp_k").alias("temp_k"))
    first = cities.groupBy("time_num").agg(F.min(F.struct("city_id", "rank", "temp_k")).alias("first"))
    days = F.floor(F.col("time_num") / 86400).cast("int")
    at = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), F.pmod("time_num", F.lit(86400)).cast("decimal(18,6)"))
    return first.select(
        at.alias("observed_at"), "first.city_id", F.element_at(F.array(*map(F.lit, labels)), F.col("first.rank").cast("int")).alias("weather_condition"), "first.temp_k"
    )


def weather_at_start(trips: DataFrame, weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each eligible trip with the latest weather observed up to its start, in any city; null if there is none."""
    rides = eligible_trips(trips).select("bike_id", "start_time", "start_station_id")
    found = with_latest(rides, "start_time", observations(weather, cfg), "observed_at", hours=6)
    return found.select("bike_id", "start_time", "start_station_id", "latest.observed_at", "latest.city_id", "latest.weather_condition", "latest.temp_k")


def stock_changes(trips: DataFrame) -> DataFrame:
    """Bikes that come to a station less those that leave it, for each moment: ``station_id``, ``at``, ``change``."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stop_time").alias("at"), F.lit(1).alias("change")),
    )
    moves = require_key(eligible_trips(trips).select(F.inline(ends)), ["station_id", "at"])
    return moves.groupBy("station_id", "at").agg(F.sum("change").alias("change"))


def usable_counts(counts: DataFrame) -> DataFrame:
    """Complete counts of bikes and docks, the last of those made at one station and moment."""
    complete = require_key(counts, ["station_id", "counted_at", "bikes_present", "dock_count"])
    last = complete.groupBy("station_id", "counted_at").agg(F.max(F.struct("count_id", "bikes_present", "dock_count")).alias("last"))
    return last.select("station_id", "counted_at", "last.bikes_present", "last.dock_count")


def estimated_stock(trips: DataFrame, counts: DataFrame) -> DataFrame:
    """Bikes at each station at every moment of a change: ``station_id``, ``counted_at``, ``dock_count``, ``at``, ``stock``.

    A count holds until the station's next one. The stock is the count plus all
    later changes, which are summed for each moment before they are ordered.
    The count itself is the first row.
    """
    counted = usable_counts(counts)
    moved = with_latest(stock_changes(trips), "at", counted, "counted_at", hours=24 * 7, keys=["station_id"], out="count")
    later = moved.where(F.col("at") > F.col("count.counted_at")).select("station_id", "count.*", "at", "change")
    moments = later.unionByName(counted.select("*", F.col("counted_at").alias("at"), F.lit(0).cast("long").alias("change")))
    so_far = F.sum("change").over(Window.partitionBy("station_id", "counted_at").orderBy("at"))
    return moments.select("station_id", "counted_at", "dock_count", "at", (F.col("bikes_present") + so_far).alias("stock"))


def stock_alerts(trips: DataFrame, counts: DataFrame, margin: int) -> DataFrame:
    """For each count, the first moment with ``margin`` bikes or fewer ('EMPTY') and with as few free docks ('FULL')."""
    stock = estimated_stock(trips, counts)
    moment = F.struct("at", "stock")
    firsts = stock.groupBy("station_id", "counted_at", "dock_count").agg(
        F.min(F.when(F.col("stock") <= margin, moment)).alias("EMPTY"), F.min(F.when(F.col("dock_count") - F.col("stock") <= margin, moment)).alias("FULL")
    )
    alerts = F.explode(F.array(*(F.struct(F.lit(kind).alias("alert"), F.col(kind).alias("first")) for kind in ("EMPTY", "FULL"))))
    return firsts.select("station_id", "counted_at", "dock_count", alerts.alias("a")).where("a.first is not null").select(
        "station_id", "counted_at", "a.alert", F.col("a.first.at").alias("alert_ts"), "a.first.stock", "dock_count"
    )


def peak_use(trips: DataFrame) -> DataFrame:
    """Per date, the most rides under way at one moment, and the first moment with so many: ``use_date``, ``peak_bikes``, ``peak_from``.

    Changes are summed for each moment. Those of a date are then added up in
    order, on top of what the dates before leave, which is a sum over dates.
    Dates on which nothing changes keep the rides of the date before.
    """
    ride = ["bike_id", "start_time", "stop_time", "start_station_id", "end_station_id"]
    rides = valid_rows(first_copies(trips)).where("start_time < stop_time").select(ride).distinct()
    moves = F.array(*(F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("start_time", 1), ("stop_time", -1))))
    moments = rides.select(F.inline(moves)).groupBy("at").agg(F.sum("change").alias("change")).withColumn("use_date", F.col("at").cast("date"))
    midnights = F.col("use_date").cast("timestamp_ntz").alias("at")
    moments = moments.unionByName(moments.select("use_date").distinct().select(midnights, F.lit(0).cast("long").alias("change"), "use_date"))
    dates = moments.groupBy("use_date").agg(F.sum("change").alias("net"))
    in_order = Window.orderBy("use_date")  # one row per date
    dates = dates.select("use_date", F.sum("net").over(in_order).alias("after"), F.lead("use_date").over(in_order).alias("next")).withColumn("carried", F.coalesce(F.lag("after").over(in_order), F.lit(0)))
    within = F.sum("change").over(Window.partitionBy("use_date").orderBy("at"))  # rows of one moment count together
    running = moments.withColumn("within", within).join(dates, "use_date").withColumn("rides", F.col("carried") + F.col("within"))
    best = running.groupBy("use_date").agg(F.min(F.struct((-F.col("rides")).alias("less"), "at")).alias("best"))
    busy = best.select("use_date", (-F.col("best.less")).alias("peak_bikes"), F.col("best.at").alias("peak_from"))
    between = F.explode(F.sequence(F.date_add("use_date", 1), F.date_sub("next", 1))).alias("use_date")
    quiet = dates.where("after > 0 and next > date_add(use_date, 1)").select(between, F.col("after").alias("peak_bikes"))
    return busy.unionByName(quiet.withColumn("peak_from", midnights)).where("peak_bikes > 0")


def trip_start_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with the latest weather observed before it started, to study how weather drives riding."""
    return weather_at_start(trips(spark, source_dir), weather(spark, source_dir))


def station_stock_alerts(spark: SparkSession, source_dir: str, margin: int = 2) -> DataFrame:
    """Stations about to run empty or full, from their last count of bikes and docks and the trips since."""
    return stock_alerts(trips(spark, source_dir), read_checked(spark, f"{source_dir.rstrip('/')}/station_counts.parquet", schemas.STATION_COUNTS), margin)


def peak_bikes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most bikes on the road at the same moment and when that was, to size the fleet."""
    return peak_use(trips(spark, source_dir))
