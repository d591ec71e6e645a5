"""The date dimension and its incremental load.

The calendar is generated for an inclusive range of days. Its target only
grows: a run appends the days after the target's latest day, so a rerun adds
nothing, a later end date adds only the new days, and an earlier start date
backfills nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.calendar import calendar_columns
from velostar.functions.timezones import run_ts_literal
from velostar.operators.incremental import rows_after

CALENDAR_FLOOR = "1900-01-01"

DIM_DATE_COLUMNS = (
    "date_day", "date_key", "year_num", "quarter_num", "month_num", "month_name", "day_of_month",
    "day_of_week_iso", "day_name_short", "day_name", "week_of_year", "week_start_date", "week_end_date",
    "is_weekend", "fiscal_year", "fiscal_month_num", "fiscal_quarter", "fiscal_month_name",
    "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end", "is_year_start",
    "is_year_end", "is_fiscal_year_start", "is_fiscal_year_end", "dw_load_ts",
)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``date_day``."""
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day"))
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def with_calendar_attributes(days: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the 25 calendar and fiscal attributes of ``date_day`` after it."""
    rest = [c for c in days.columns if c != "date_day"]
    return days.select("date_day", *calendar_columns("date_day", cfg.fiscal_start_month), *rest)


def stg_date(spark: SparkSession, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every day of the configured range with its attributes and ``dw_load_ts``."""
    days = date_spine(spark, cfg.calendar_start, cfg.calendar_end)
    return with_calendar_attributes(days, cfg).withColumn("dw_load_ts", run_ts_literal(run_ts))


def calendar_schema(spark: SparkSession) -> T.StructType:
    return stg_date(spark, "1900-01-01 00:00:00").schema


def calendar_mark(target: DataFrame) -> str:
    """The target's latest ``date_day`` as text, or 1900-01-01 when it is empty."""
    mark = target.agg(F.coalesce(F.max("date_day"), F.lit(CALENDAR_FLOOR).cast("date")).alias("m")).first()["m"]
    return mark.isoformat()


def extend_calendar(
    spark: SparkSession, target_path: str, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append the missing later days to the calendar at ``target_path``.

    Returns the appended rows, read back from the target. Rows already in the
    target, and their ``dw_load_ts``, are left as they are. The new days are
    one file, so a run that stops leaves all of them or none.
    """
    schema = calendar_schema(spark)
    target = _read_target(spark, target_path, schema)
    mark = calendar_mark(target)
    new_days = rows_after(stg_date(spark, run_ts, cfg), "date_day", mark)
    new_days.coalesce(1).write.mode("append").parquet(target_path)
    return rows_after(spark.read.schema(schema).parquet(target_path), "date_day", mark)


def full_calendar(spark: SparkSession, target_path: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every stored day with attributes derived from ``date_day`` and its stored ``dw_load_ts``.

    Attributes are pure functions of the day, so a target that stores only
    ``date_day``, ``date_key`` and ``dw_load_ts`` still yields the full dimension.
    """
    stored = _read_target(spark, target_path, calendar_schema(spark)).select("date_day", "dw_load_ts")
    return with_calendar_attributes(stored, cfg).select(*DIM_DATE_COLUMNS)


def _read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_calendar(
    spark: SparkSession, target_path: str, warehouse, run_ts: datetime | str, cfg: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extend the calendar target, then copy the full calendar to ``MART.dim_date``.

    Returns the rows this run appended.
    """
    from velostar.sources.store import MART

    appended = extend_calendar(spark, target_path, run_ts, cfg)
    warehouse.replace(full_calendar(spark, target_path, cfg), MART, "dim_date")
    return appended
