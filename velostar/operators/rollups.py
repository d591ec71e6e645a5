"""Daily rollups of trips and weather.

Every rollup aggregates before any join, so the later joins see one row per
day (or per day and condition) and never the trip rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.calendar import date_key

WEATHER_MEANS = (
    ("temp_k", "avg_temp_k"),
    ("humidity_pct", "avg_humidity_pct"),
    ("cloud_pct", "avg_cloud_pct"),
    ("wind_speed", "avg_wind_speed"),
)


def _means():
    return [F.avg(src).alias(out) for src, out in WEATHER_MEANS]


def trips_by_day(trips: DataFrame, duration: str = "tripduration_sec", distance: str = "distance_km") -> DataFrame:
    """Per ``trip_date`` (NULL is one group): count, mean duration, mean and total distance.

    Means and sums skip NULLs; with missing coordinates the mean distance
    times the count need not equal the total.
    """
    return trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(duration).alias("avg_duration_sec"),
        F.avg(distance).alias("avg_distance_km"),
        F.sum(distance).alias("total_distance_km"),
    ).withColumn("date_key", date_key("trip_date"))


def _ratio(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def _condition_partials(weather: DataFrame) -> DataFrame:
    """Per weather day and upper-cased condition: sums and counts of the measures.

    Sums and counts, rather than means, let a day-level summary be combined
    from these few rows without scanning the weather rows again. The weather
    id of the latest load (the greatest id on a tie) is found in two hash
    aggregations: per day, condition and id first, then over those few rows.
    """
    cond = F.upper(F.coalesce(F.col("weather_condition"), F.lit("UNKNOWN")))
    partial = []
    for src, _ in WEATHER_MEANS:
        partial += [F.sum(src).alias(f"_sum_{src}"), F.count(src).alias(f"_n_{src}")]
    per_id = (
        weather.withColumn("_cond", cond)
        .groupBy("weather_date", "_cond", "weather_id")
        .agg(
            F.max("city_id").alias("city_id"),
            F.count(F.lit(1)).alias("row_count"),
            *partial,
            F.max("src_load_ts_utc").alias("src_load_ts_utc"),
            F.max("src_load_ts_nz").alias("src_load_ts_nz"),
        )
    )
    sums = [F.sum(c).alias(c) for c in per_id.columns if c.startswith("_sum_") or c.startswith("_n_")]
    return (
        per_id.groupBy("weather_date", "_cond")
        .agg(
            F.max("city_id").alias("city_id"),
            F.max(F.struct("src_load_ts_utc", "weather_id")).getField("weather_id").alias("weather_id"),
            F.sum("row_count").alias("row_count"),
            *sums,
            F.max("src_load_ts_utc").alias("src_load_ts_utc"),
            F.max("src_load_ts_nz").alias("src_load_ts_nz"),
        )
        .withColumnRenamed("_cond", "weather_condition")
    )


def weather_by_day(weather: DataFrame) -> DataFrame:
    """Per weather day and upper-cased condition over staged weather rows.

    ``city_id`` is the greatest id; ``weather_id`` comes from a row with the
    latest source load time (the greatest id among tied rows); means skip
    NULLs; the UTC and local load-time maxima are taken separately.
    """
    parts = _condition_partials(weather)
    return parts.select(
        "weather_date",
        "weather_condition",
        "city_id",
        "weather_id",
        "row_count",
        *[_ratio(f"_sum_{src}", f"_n_{src}").alias(out) for src, out in WEATHER_MEANS],
        "src_load_ts_utc",
        "src_load_ts_nz",
    ).withColumn("date_key", date_key("weather_date"))


def condition_means(weather: DataFrame) -> DataFrame:
    """Per weather day and condition as labelled: the four weather means."""
    return weather.groupBy("weather_date", "weather_condition").agg(*_means())


def day_weather_summary(weather: DataFrame) -> DataFrame:
    """One summary per weather day over staged weather rows.

    Means, city maximum and load-time maxima span all rows of the day. The
    condition is the upper-cased condition with most rows, alphabetically
    first on a tie, and ``weather_id`` comes from that condition's row with
    the latest load time. The day is combined from the per-condition
    partials, so the weather rows are aggregated once.
    """
    parts = _condition_partials(weather)
    sums = []
    for src, _ in WEATHER_MEANS:
        sums += [F.sum(f"_sum_{src}").alias(f"_sum_{src}"), F.sum(f"_n_{src}").alias(f"_n_{src}")]
    pick = F.min(
        F.struct(
            F.negative(F.col("row_count")).alias("neg_rows"),
            F.col("weather_condition").alias("weather_condition"),
            F.col("weather_id").alias("weather_id"),
        )
    )
    day = parts.groupBy("weather_date").agg(
        F.max("city_id").alias("city_id"),
        pick.alias("_pick"),
        *sums,
        F.max("src_load_ts_utc").alias("src_load_ts_utc"),
        F.max("src_load_ts_nz").alias("src_load_ts_nz"),
    )
    return day.select(
        "weather_date",
        F.col("_pick.weather_condition").alias("weather_condition"),
        "city_id",
        F.col("_pick.weather_id").alias("weather_id"),
        *[_ratio(f"_sum_{src}", f"_n_{src}").alias(out) for src, out in WEATHER_MEANS],
        "src_load_ts_utc",
        "src_load_ts_nz",
    ).withColumn("date_key", date_key("weather_date"))
