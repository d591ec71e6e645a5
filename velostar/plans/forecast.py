"""Forecast of daily trips from the calendar and the weather."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.labels import weather_condition
from velostar.operators.quality import eligible_trips, first_copies, valid_rows
from velostar.plans.calendar import date_spine
from velostar.plans.jobs import trips, weather
from velostar.sources.store import stored

WEATHER = ("temp_k", "rain", "wind_speed")
FEATURES = ("season_sin", "season_cos", "half_sin", "half_cos", "weekend", *WEATHER)


def daily_demand(trips: DataFrame, weather: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every day from the first to the last trip with its trips, the season and the day's mean weather (null if none was seen)."""
    counts = stored(eligible_trips(trips).where("trip_date is not null").groupBy("trip_date").agg(F.count(F.lit(1)).alias("actual_trips")))
    first, last = counts.agg(F.min("trip_date"), F.max("trip_date")).first()
    days = date_spine(trips.sparkSession, first or date(2000, 1, 2), last or date(2000, 1, 1)).withColumnRenamed("date_day", "trip_date")
    rain = (weather_condition(cfg.condition_rules, cfg.default_condition) == "Rain").cast("double")
    seen = valid_rows(first_copies(weather)).withColumn("rain", rain).groupBy(F.col("weather_date").alias("trip_date")).agg(*(F.avg(c).alias(c) for c in WEATHER))
    turn = F.dayofyear("trip_date") * (2 * math.pi / 365.25)
    return days.join(counts, "trip_date", "left").join(seen, "trip_date", "left").withColumns(
        {
            "actual_trips": F.coalesce("actual_trips", F.lit(0)), "season_sin": F.sin(turn), "season_cos": F.cos(turn),
            "half_sin": F.sin(2 * turn), "half_cos": F.cos(2 * turn), "weekend": (F.weekday("trip_date") >= 5).cast("double"),
        }
    )


def forecast_demand(trips: DataFrame, weather: DataFrame, train_end: date | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips of each day after ``train_end`` beside their forecast: ``trip_date``, ``actual_trips``, ``predicted_trips``.

    A Poisson regression learns from the days up to ``train_end``. Missing
    weather counts as the mean of those days. Without any trip up to then the
    forecast is 0.
    """
    days = stored(daily_demand(trips, weather, cfg).coalesce(1).sortWithinPartitions("trip_date"))  # one row per day, always added up in one order
    past = F.col("trip_date") <= F.lit(str(train_end)).cast("date")
    usual = days.where(past).agg(F.sum("actual_trips").alias("trips"), *(F.avg(c).alias(c) for c in WEATHER), *(F.stddev(c).alias(f"{c}_spread") for c in WEATHER)).first()
    later = days.where(~past)
    if not usual["trips"]:
        return later.select("trip_date", "actual_trips", F.lit(0.0).alias("predicted_trips"))
    scaled = {c: F.coalesce((F.col(c) - F.lit(usual[c])) / F.lit(usual[f"{c}_spread"] or 1.0), F.lit(0.0)) for c in WEATHER}
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual_trips", regParam=0.001, predictionCol="forecast")
    model = regression.fit(ready.transform(days.where(past).withColumns(scaled)))
    forecast = model.transform(ready.transform(later.withColumns(scaled)))
    return forecast.select("trip_date", "actual_trips", F.round("forecast", 6).alias("predicted_trips"))


def daily_demand_forecast(spark: SparkSession, source_dir: str, train_end: str = "2025-12-31") -> DataFrame:
    """Forecast the trips of each day with a model trained on earlier days, to plan fleet and staff."""
    return forecast_demand(trips(spark, source_dir), weather(spark, source_dir), train_end)
