"""Build the whole star schema in dependency order.

Staging datasets are stored in ``STAGE``, where later sessions read them by
name. The calendar is loaded incrementally. Dimensions are stored in ``MART``
before the facts read them back. So each dataset is computed once, from the
stored tables before it. One run time stamps every audit column.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.plans import calendar, dimensions, facts, staging
from velostar.sources.store import MART, STAGE, Warehouse

BUILD_ORDER = (
    "stg_trips", "stg_weather", "stg_stations", "stg_date", "stg_trips_daily", "stg_trips_daily_weather",
    "dim_date", "dim_station", "dim_user_type", "dim_city", "dim_weather", "fact_trip", "fact_trips_daily",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


@dataclass
class MartBuild:
    """The stored datasets of one build."""

    datasets: dict[str, DataFrame] = field(default_factory=dict)
    layers: dict[str, str] = field(default_factory=dict)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per dataset: name, layer and the rows it holds.

        All counts are taken in one Spark job (a union of one-row aggregates)
        and the thirteen resulting rows are returned as a small table.
        """
        counts = [
            self.datasets[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"), F.lit(self.layers[name]).alias("layer"), "row_count"
            )
            for name in BUILD_ORDER
        ]
        rows = {r["dataset"]: (r["dataset"], r["layer"], r["row_count"]) for r in reduce(DataFrame.unionByName, counts).collect()}
        return spark.createDataFrame([rows[name] for name in BUILD_ORDER], SUMMARY_SCHEMA)


def run_concurrently(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent writes as concurrent Spark jobs and return their results.

    Each task is small next to the cluster, so running them side by side
    keeps the executors busy instead of idling between sequential jobs.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def store_copies(trips: DataFrame, weather: DataFrame, warehouse: Warehouse, run_ts: datetime | str, cfg: MartConfig) -> dict[str, DataFrame]:
    """Store the staging datasets that come straight from the sources: trips, weather and stations."""
    return run_concurrently(
        {
            "stg_trips": lambda: warehouse.replace(staging.stg_trips(trips, run_ts, cfg), STAGE, "stg_trips"),
            "stg_weather": lambda: warehouse.replace(staging.stg_weather(weather, run_ts, cfg), STAGE, "stg_weather"),
            "stg_stations": lambda: warehouse.replace(staging.stg_stations(trips, run_ts, cfg), STAGE, "stg_stations"),
        }
    )


def store_days(staged: dict[str, DataFrame], warehouse: Warehouse, run_ts: datetime | str, cfg: MartConfig, corrected: bool) -> dict[str, DataFrame]:
    """Store the two daily staging datasets, built from the stored trips and weather."""
    daily = warehouse.replace(
        staging.stg_trips_daily(staged["stg_trips"], staged["stg_weather"], run_ts, cfg, corrected), STAGE, "stg_trips_daily"
    )
    days = calendar.stg_date(warehouse.spark, run_ts, cfg)
    pairs_input = staging.daily_trips(staged["stg_trips"]) if corrected else daily
    pairs = staging.stg_trips_daily_weather(pairs_input, staged["stg_weather"], days, run_ts, cfg)
    return {"stg_trips_daily": daily, "stg_trips_daily_weather": warehouse.replace(pairs, STAGE, "stg_trips_daily_weather")}


def build_staging(
    trips: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> dict[str, DataFrame]:
    """Store the five staging datasets in ``STAGE`` and return them by name. Nothing else in the layer is touched."""
    warehouse.ensure_layers(STAGE)
    staged = store_copies(trips, weather, warehouse, run_ts, cfg)
    return staged | store_days(staged, warehouse, run_ts, cfg, corrected)


def build_mart(
    spark: SparkSession,
    trips: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime | str,
    cfg: MartConfig = DEFAULT_CONFIG,
    corrected: bool = False,
) -> MartBuild:
    """Build every dataset; ``corrected`` swaps in the corrected variants.

    Corrected mode changes the daily staging datasets, the rider-type and
    city dimensions and both facts; the others are the same in both modes.
    Datasets that do not read each other are written side by side.
    """
    warehouse.ensure_layers(STAGE, MART)
    calendar_path = warehouse.table_folder(STAGE, "stg_date") + "/data"

    def keep(name: str, df: DataFrame, **layout) -> DataFrame:
        return warehouse.replace(df, MART, name, **layout)

    def load_calendar() -> DataFrame:
        calendar.extend_calendar(spark, calendar_path, run_ts, cfg)
        warehouse.publish(calendar_path, calendar.calendar_schema(spark), STAGE, "stg_date")
        return keep("dim_date", calendar.full_calendar(spark, calendar_path, cfg))

    first = run_concurrently({"copies": lambda: store_copies(trips, weather, warehouse, run_ts, cfg), "dim_date": load_calendar})
    staged = first["copies"]
    dims = run_concurrently(
        {
            "days": lambda: store_days(staged, warehouse, run_ts, cfg, corrected),
            "dim_station": lambda: keep("dim_station", dimensions.dim_station(spark, staged["stg_stations"], run_ts, cfg)),
            "dim_user_type": lambda: keep("dim_user_type", dimensions.dim_user_type(spark, staged["stg_trips"], run_ts, cfg, corrected)),
            "dim_city": lambda: keep("dim_city", dimensions.dim_city(spark, staged["stg_weather"], run_ts, cfg, corrected)),
            "dim_weather": lambda: keep("dim_weather", dimensions.dim_weather(spark, staged["stg_weather"], run_ts, cfg)),
        }
    )
    staged |= dims.pop("days")
    dims["dim_date"] = first["dim_date"]
    fact = facts.fact_trip(staged["stg_trips"], dims["dim_station"], dims["dim_user_type"], run_ts, cfg, corrected)
    daily_fact = facts.fact_trips_daily(staged["stg_trips_daily"], dims["dim_weather"], run_ts, cfg, corrected)
    fact_tables = run_concurrently(
        {
            "fact_trip": lambda: keep("fact_trip", fact, partition_by=facts.fact_trip_layout(), sort_by=facts.FACT_TRIP_SORT),
            "fact_trips_daily": lambda: keep("fact_trips_daily", daily_fact),
        }
    )
    staged["stg_date"] = spark.read.schema(calendar.calendar_schema(spark)).parquet(calendar_path)
    return MartBuild(staged | dims | fact_tables, dict.fromkeys(staged, STAGE) | dict.fromkeys(dims | fact_tables, MART))
