"""Batch jobs over a source folder.

Each job takes a session and the folder holding the Parquet tables
``bike_trips``, ``city_weather``, ``calendar_loaded`` and ``station_loaded``,
and returns one DataFrame. Jobs that stamp build times take ``run_ts``;
without it they use the session setting ``velostar.run_ts`` and otherwise
the sources' high-water mark (the latest load time in either source), so a
rebuild of unchanged sources reproduces identical tables. Jobs that build a
dataset of the mart store it in its layer, under ``root`` or else in a new
folder, and return the stored table.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT_CONFIG, MartConfig
from velostar.functions.labels import dim_user_type_form
from velostar.operators.incremental import FLOOR_TS, rows_after, upsert_by_key
from velostar.operators.quality import first_copies
from velostar.plans import analytics, calendar, checks, dimensions, facts, staging
from velostar.plans.mart import build_mart, build_staging, run_concurrently
from velostar.sources.readers import read_checked, read_trips, read_weather
from velostar.sources.store import MART, STAGE, Warehouse, new_run_id, scratch_folder, stored, write_partitioned
from velostar import schemas

RUN_TS_SETTING = "velostar.run_ts"


def trips_path(source_dir: str) -> str:
    """Path of the trip source table under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/bike_trips.parquet"


def weather_path(source_dir: str) -> str:
    """Path of the weather source table under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/city_weather.parquet"


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip source, read with its declared schema checked."""
    return read_trips(spark, trips_path(source_dir))


def weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather source, read with its declared schema checked."""
    return read_weather(spark, weather_path(source_dir))


def latest_load(*sources: DataFrame) -> str:
    """The latest ``load_ts`` in any of the sources, as text."""
    marks = reduce(DataFrame.unionByName, [source.select("load_ts") for source in sources])
    mark = marks.agg(F.max("load_ts").alias("m")).first()["m"]
    return mark.isoformat(sep=" ") if mark is not None else FLOOR_TS


def resolve_run_ts(spark: SparkSession, source_dir: str, run_ts: datetime | str | None = None) -> str:
    """The run time as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    if run_ts is not None:
        return run_ts if isinstance(run_ts, str) else run_ts.isoformat(sep=" ")
    configured = spark.conf.get(RUN_TS_SETTING, None)
    if configured:
        return configured
    return latest_load(trips(spark, source_dir), weather(spark, source_dir))


def _keep(df: DataFrame, layer: str, name: str, root: str | None, **layout) -> DataFrame:
    """Store ``df`` as ``layer.name`` and return the stored table."""
    spark = df.sparkSession
    return Warehouse(spark, root or scratch_folder(spark, "mart")).replace(df, layer, name, **layout)


# Staging datasets -----------------------------------------------------------

def read_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip row as delivered, with the declared 27-column schema checked."""
    return trips(spark, source_dir)


def read_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every weather row as delivered, with the declared 34-column schema checked."""
    return weather(spark, source_dir)


def stg_trips(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Staged trips: first copies with distance and UTC and local source and build times."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return _keep(staging.stg_trips(trips(spark, source_dir), ts, cfg), STAGE, "stg_trips", root)


def stg_weather(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Staged weather: first copies with a condition label and UTC and local times."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return _keep(staging.stg_weather(weather(spark, source_dir), ts, cfg), STAGE, "stg_weather", root)


def stg_stations(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """One row per station on valid first-copy trips, with its latest name and coordinates."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return _keep(staging.stg_stations(trips(spark, source_dir), ts, cfg), STAGE, "stg_stations", root)


def _daily(spark, source_dir, run_ts, cfg, corrected):
    ts = resolve_run_ts(spark, source_dir, run_ts)
    st = staging.stg_trips(trips(spark, source_dir), ts, cfg)
    sw = staging.stg_weather(weather(spark, source_dir), ts, cfg)
    return ts, st, sw, staging.stg_trips_daily(st, sw, ts, cfg, corrected)


def stg_trips_daily(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Daily trip rollup beside that day's weather, one row per day and weather condition."""
    return _keep(_daily(spark, source_dir, run_ts, cfg, False)[3], STAGE, "stg_trips_daily", root)


def stg_trips_daily_corrected(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily trip rollup with the day's weather summarised once: one row per trip day."""
    return _daily(spark, source_dir, run_ts, cfg, True)[3]


def stg_trips_daily_weather(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Each daily trip row paired with every weather condition of its day, calendar days only."""
    ts, _, sw, daily = _daily(spark, source_dir, run_ts, cfg, False)
    return _keep(staging.stg_trips_daily_weather(daily, sw, calendar.stg_date(spark, ts, cfg), ts, cfg), STAGE, "stg_trips_daily_weather", root)


def stg_trips_daily_weather_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per calendar day and condition, carrying the day's trip measures once."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    st = staging.stg_trips(trips(spark, source_dir), ts, cfg)
    sw = staging.stg_weather(weather(spark, source_dir), ts, cfg)
    return staging.stg_trips_daily_weather(staging.daily_trips(st), sw, calendar.stg_date(spark, ts, cfg), ts, cfg)


# Dimensions -----------------------------------------------------------------

def _stored_together(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint independent small intermediates as concurrent Spark jobs."""
    return run_concurrently({name: (lambda df=df: stored(df)) for name, df in frames.items()})


def dim_station(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Station dimension: hashed keys, latest attributes and an unknown member."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return _keep(dimensions.dim_station(spark, staging.stg_stations(trips(spark, source_dir), ts, cfg), ts, cfg), MART, "dim_station", root)


def dim_station_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the station dimension with history: one row per period in which a station kept its name and place."""
    warehouse = Warehouse(spark, root or scratch_folder(spark, "stations"))
    return warehouse.replace(dimensions.dim_station_history(trips(spark, source_dir)), MART, "dim_station_history")


def _user_types(spark, source_dir, run_ts, cfg, corrected):
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return dimensions.dim_user_type(spark, staging.stg_trips(trips(spark, source_dir), ts, cfg), ts, cfg, corrected)


def dim_user_type(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Rider-type dimension: one hashed row per trimmed, case-sensitive rider type."""
    return _keep(_user_types(spark, source_dir, run_ts, cfg, False), MART, "dim_user_type", root)


def dim_user_type_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Rider-type dimension in trimmed upper-case form, always with an UNKNOWN row."""
    return _keep(_user_types(spark, source_dir, run_ts, cfg, True), MART, "dim_user_type_corrected", root)


def _cities(spark, source_dir, run_ts, cfg, corrected):
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return dimensions.dim_city(spark, staging.stg_weather(weather(spark, source_dir), ts, cfg), ts, cfg, corrected)


def dim_city(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """City dimension: one row per distinct combination of city attributes, plus an unknown member."""
    return _keep(_cities(spark, source_dir, run_ts, cfg, False), MART, "dim_city", root)


def dim_city_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """City dimension with exactly one row per city id (its latest attributes), plus an unknown member."""
    return _keep(_cities(spark, source_dir, run_ts, cfg, True), MART, "dim_city_corrected", root)


def dim_weather(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Weather-kind dimension: the latest variant per id, main and description, plus an unknown member."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return _keep(dimensions.dim_weather(spark, staging.stg_weather(weather(spark, source_dir), ts, cfg), ts, cfg), MART, "dim_weather", root)


def weather_id_latest_variant(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per weather id, the dimension variant loaded last and the number of variants."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    return dimensions.weather_latest_variant(dimensions.dim_weather(spark, staging.stg_weather(weather(spark, source_dir), ts, cfg), ts, cfg))


# Facts ----------------------------------------------------------------------

def _fact_layout() -> dict:
    return {"partition_by": facts.fact_trip_layout(), "sort_by": facts.FACT_TRIP_SORT}


def _trip_fact(spark, source_dir, run_ts, cfg, corrected):
    ts = resolve_run_ts(spark, source_dir, run_ts)
    source = trips(spark, source_dir)
    st = staging.stg_trips(source, ts, cfg)
    dims = _stored_together(
        {
            "dim_station": dimensions.dim_station(spark, staging.stg_stations(source, ts, cfg), ts, cfg),
            "dim_user_type": dimensions.dim_user_type(spark, st, ts, cfg, corrected),
        }
    )
    return ts, st, dims["dim_station"], dims["dim_user_type"]


def fact_trip(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Trip fact: date, station and rider-type keys and measures of every valid, unflagged first-copy trip."""
    ts, st, stations, user_types = _trip_fact(spark, source_dir, run_ts, cfg, False)
    return _keep(facts.fact_trip(st, stations, user_types, ts, cfg, False), MART, "fact_trip", root, **_fact_layout())


def fact_trip_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Trip fact whose station and rider-type keys always resolve to a dimension row."""
    ts, st, stations, user_types = _trip_fact(spark, source_dir, run_ts, cfg, True)
    return _keep(facts.fact_trip(st, stations, user_types, ts, cfg, True), MART, "fact_trip_corrected", root, **_fact_layout())


def _daily_fact(spark, source_dir, run_ts, cfg, corrected):
    ts, _, sw, daily = _daily(spark, source_dir, run_ts, cfg, corrected)
    weather_dim = stored(dimensions.dim_weather(spark, sw, ts, cfg))
    return facts.fact_trips_daily(daily, weather_dim, ts, cfg, corrected)


def fact_trips_daily(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Daily trip fact: each daily trip-and-weather row with its weather dimension key."""
    return _keep(_daily_fact(spark, source_dir, run_ts, cfg, False), MART, "fact_trips_daily", root)


def fact_trips_daily_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Daily trip fact with one row per trip day and a single weather key."""
    return _keep(_daily_fact(spark, source_dir, run_ts, cfg, True), MART, "fact_trips_daily_corrected", root)


def append_fact_trip(
    spark: SparkSession, source_dir: str, fact_path: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append to the stored trip fact at ``fact_path`` the trips loaded after its mark.

    The mark is the greatest ``src_load_ts_utc`` of the fact's complete loads
    (1900-01-01 when it has none). Only trips above it are read. A station's key
    is a hash of its id alone. A rider type's key depends on the forms that
    occur in any trip, so these are kept beside the fact. Returns the appended
    rows, read back from the fact; a rerun with the new mark appends nothing.
    """
    ts = resolve_run_ts(spark, source_dir, run_ts)
    mark = fact_mark(spark, fact_path)
    mark_text = mark.isoformat(sep=" ") if mark is not None else FLOOR_TS
    source = trips(spark, source_dir)
    new = rows_after(source, "load_ts", mark_text)
    st = staging.stg_trips(new, ts, cfg)
    stations = stored(dimensions.dim_station(spark, staging.stg_stations(new, ts, cfg), ts, cfg))
    user_types = dimensions.dim_user_type(spark, known_user_types(source, fact_path, mark_text), ts, cfg)
    rows = facts.fact_trip(st, stations, user_types, ts, cfg)
    store_fact_trip(rows, fact_path)
    return facts.trips_loaded_after(stored_fact(spark, fact_path, rows), mark_text)


USER_TYPES_FOLDER = "_user_types"


def known_user_types(source: DataFrame, fact_path: str, mark: str) -> DataFrame:
    """The rider types of all first-copy trips, with those that are new added to the list beside the fact.

    The first time, all trips are read for it. Later on, only those loaded
    after ``mark`` are, and the few without a load time.
    """
    spark, folder = source.sparkSession, f"{fact_path.rstrip('/')}/{USER_TYPES_FOLDER}"
    listed = Warehouse(spark, fact_path).exists(folder)
    unread = source.where((F.col("load_ts") > F.lit(mark).cast("timestamp_ntz")) | F.col("load_ts").isNull()) if listed else source
    found = first_copies(unread).select(dim_user_type_form("user_type").alias("user_type")).distinct()
    if listed:
        found = found.join(spark.read.schema("user_type string").parquet(folder), "user_type", "left_anti")
    found = stored(found)
    if not listed or not found.isEmpty():
        found.coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema("user_type string").parquet(folder)


# Complete loads are listed in a folder whose name the Parquet reader skips.
LOADS_FOLDER = "_loads"


def complete_loads(spark: SparkSession, fact_path: str) -> dict[str, datetime | None]:
    """The loads of the stored trip fact that ended, with the greatest ``src_load_ts_utc`` of each."""
    listed = f"{fact_path.rstrip('/')}/{LOADS_FOLDER}"
    if not Warehouse(spark, fact_path).exists(listed):
        return {}
    return {row["load"]: row["mark"] for row in spark.read.schema("load string, mark timestamp_ntz").parquet(listed).collect()}


def fact_mark(spark: SparkSession, fact_path: str) -> datetime | None:
    """The greatest ``src_load_ts_utc`` in the stored trip fact, or None when it is empty or absent."""
    return max((mark for mark in complete_loads(spark, fact_path).values() if mark is not None), default=None)


def store_fact_trip(rows: DataFrame, fact_path: str) -> None:
    """Add trip fact rows under ``fact_path`` as one load, in month folders.

    The load is listed once all its files are there. A run that stops before
    that leaves files that no reader takes, and the next run loads their rows.
    """
    spark, load = rows.sparkSession, new_run_id()
    folder = f"{fact_path.rstrip('/')}/load={load}"
    write_partitioned(rows, folder, "errorifexists", **_fact_layout())
    mark = spark.read.schema(rows.schema).parquet(folder).agg(F.max("src_load_ts_utc")).first()[0]
    entry = spark.createDataFrame([(load, mark)], "load string, mark timestamp_ntz")
    entry.coalesce(1).write.mode("append").parquet(f"{fact_path.rstrip('/')}/{LOADS_FOLDER}")


def stored_fact(spark: SparkSession, fact_path: str, like: DataFrame) -> DataFrame:
    """The complete loads of the stored trip fact, in the column order of ``like``."""
    folders = [f"{fact_path.rstrip('/')}/load={load}" for load in complete_loads(spark, fact_path)]
    if not folders:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).option("basePath", fact_path).parquet(*folders).select(*like.columns)


# Whole builds -----------------------------------------------------------------

def _mart(spark, source_dir, run_ts, cfg, corrected, root):
    ts = resolve_run_ts(spark, source_dir, run_ts)
    warehouse = Warehouse(spark, root or scratch_folder(spark, "mart"))
    build = build_mart(spark, trips(spark, source_dir), weather(spark, source_dir), warehouse, ts, cfg, corrected)
    return build, warehouse, ts


def mart_build(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None) -> DataFrame:
    """Build the star schema under ``root`` (a new folder by default); one row per dataset."""
    build, _, _ = _mart(spark, source_dir, run_ts, cfg, False, root)
    return build.summary(spark)


def mart_build_corrected(
    spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None
) -> DataFrame:
    """Build the corrected star schema, then run the invariant checks on it."""
    build, _, _ = _mart(spark, source_dir, run_ts, cfg, True, root)
    report = checks.mart_invariants_of(build.datasets, cfg.max_broadcast_rows)
    failed = [row["check_name"] for row in report.collect() if not row["passed"]]
    if failed:
        raise AssertionError(f"corrected mart fails its invariants: {', '.join(failed)}")
    return build.summary(spark)


def staging_layer_build(
    spark: SparkSession, trips_table: str = "core.bike_trips", weather_table: str = "core.city_weather",
    run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None,
) -> DataFrame:
    """Build the staging layer from two catalog tables and publish its five datasets in ``STAGE``.

    Returns one row per dataset, as another session reads it by name: its
    ``row_count`` and ``column_count``. A rerun replaces the five datasets only.
    """
    sources = read_trips(spark, trips_table), read_weather(spark, weather_table)
    warehouse = Warehouse(spark, root or scratch_folder(spark, "staging"))
    names = list(build_staging(*sources, warehouse, run_ts or latest_load(*sources), cfg))
    published = {name: spark.table(f"{STAGE}.{name}") for name in names}
    counts = [
        df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count"))
        for name, df in published.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def station_upsert(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG, root: str | None = None) -> DataFrame:
    """Merge a fresh station dimension into the stored one, written as a new version.

    Incoming rows win by ``station_id``; stored stations no longer seen keep
    their row unchanged. The stored table is replaced only once the merged
    result is completely written.
    """
    existing = read_checked(spark, f"{source_dir.rstrip('/')}/station_loaded.parquet", schemas.STATION_DIM)
    ts = resolve_run_ts(spark, source_dir, run_ts)
    incoming = stored(dimensions.dim_station(spark, staging.stg_stations(trips(spark, source_dir), ts, cfg), ts, cfg))
    warehouse = Warehouse(spark, root or scratch_folder(spark, "stations"))
    return warehouse.replace(upsert_by_key(existing, incoming, ["station_id"]), MART, "dim_station")


# Corrected datasets, kept lazy, for checks ------------------------------------

def _checked_dims(spark, source, st, sw, ts, cfg, corrected):
    """Station, rider-type and weather dimensions and the calendar, checkpointed side by side."""
    return _stored_together(
        {
            "dim_station": dimensions.dim_station(spark, staging.stg_stations(source, ts, cfg), ts, cfg),
            "dim_user_type": dimensions.dim_user_type(spark, st, ts, cfg, corrected),
            "dim_weather": dimensions.dim_weather(spark, sw, ts, cfg),
            "dim_date": calendar.stg_date(spark, ts, cfg),
        }
    )


def corrected_datasets(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The corrected mart's dimensions and facts, dimensions checkpointed."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    source = trips(spark, source_dir)
    st = staging.stg_trips(source, ts, cfg)
    sw = staging.stg_weather(weather(spark, source_dir), ts, cfg)
    dims = _checked_dims(spark, source, st, sw, ts, cfg, True)
    stations, users, weather_dim = dims["dim_station"], dims["dim_user_type"], dims["dim_weather"]
    daily = staging.stg_trips_daily(st, sw, ts, cfg, True)
    return {
        "dim_station": stations,
        "dim_user_type": users,
        "dim_city": dimensions.dim_city(spark, sw, ts, cfg, True),
        "dim_weather": weather_dim,
        "dim_date": dims["dim_date"],
        "fact_trip": facts.fact_trip(st, stations, users, ts, cfg, True),
        "fact_trips_daily": facts.fact_trips_daily(daily, weather_dim, ts, cfg, True),
        "stg_trips_daily": daily,
    }


# Checks and monitoring ----------------------------------------------------------

def orphan_fact_keys(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact rows and keys of the default mart that match no dimension row, per key kind."""
    ts = resolve_run_ts(spark, source_dir, run_ts)
    source = trips(spark, source_dir)
    st = staging.stg_trips(source, ts, cfg)
    sw = staging.stg_weather(weather(spark, source_dir), ts, cfg)
    dims = _checked_dims(spark, source, st, sw, ts, cfg, False)
    stations, users, weather_dim, cal = (dims[n] for n in ("dim_station", "dim_user_type", "dim_weather", "dim_date"))
    fact = facts.fact_trip(st, stations, users, ts, cfg, False)
    daily = facts.fact_trips_daily(staging.stg_trips_daily(st, sw, ts, cfg, False), weather_dim, ts, cfg, False)
    return checks.orphan_fact_keys(spark, fact, daily, stations, users, cal, weather_dim)


def mart_invariants(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The invariant checks of the corrected mart, one row per check."""
    return checks.mart_invariants_of(corrected_datasets(spark, source_dir, run_ts, cfg), cfg.max_broadcast_rows)


def dup_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate flags checked against the rows actually present, per content hash and source."""
    return checks.dup_flag_audit(trips(spark, source_dir), weather(spark, source_dir))


def load_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source file: delivered, invalid, unknown-validity, first-copy and flagged rows."""
    return checks.load_quality_report(trips(spark, source_dir), weather(spark, source_dir))


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current high-water mark of each source and stored target, for incremental loads."""
    base = source_dir.rstrip("/")
    cal = read_checked(spark, f"{base}/calendar_loaded.parquet", schemas.CALENDAR_TARGET)
    stations = read_checked(spark, f"{base}/station_loaded.parquet", schemas.STATION_DIM)
    return checks.high_water_marks(trips(spark, source_dir), weather(spark, source_dir), cal, stations)


def user_type_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw rider type beside its dimension form and its fact lookup form."""
    return checks.user_type_forms(trips(spark, source_dir))


def duration_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-copy trips whose reported duration disagrees with a recomputed one."""
    return checks.duration_mismatches(trips(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: trip rows that arrived two or more days after the trip, and the largest lag."""
    return checks.late_arrivals(trips(spark, source_dir))


# Analytics ------------------------------------------------------------------------

def trip_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle distance of every delivered trip row."""
    return analytics.trip_distance(trips(spark, source_dir))


def station_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and end stations of valid first-copy trips, stacked into one list of sightings."""
    return staging.station_observations(trips(spark, source_dir))


def daily_trip_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip day: count, mean duration and mean and total distance of eligible trips."""
    return analytics.daily_trip_rollup(trips(spark, source_dir))


def daily_weather_rollup(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and upper-cased condition of valid first-copy weather: means, latest id and load times."""
    return analytics.daily_weather_rollup(weather(spark, source_dir), cfg)


def condition_means(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and condition as labelled: weather means over all first-copy rows."""
    return analytics.condition_means_of(weather(spark, source_dir), cfg)


def weather_condition_labels(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct weather main and description pair with its condition label and count."""
    return analytics.weather_condition_labels(weather(spark, source_dir), cfg)


def trip_calendar_attributes(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar and April-fiscal attributes of every distinct trip date."""
    return analytics.trip_calendar_attributes(trips(spark, source_dir), cfg)


def local_load_times(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct source load time in UTC and in Auckland wall time."""
    return analytics.local_load_times(trips(spark, source_dir), weather(spark, source_dir), cfg.zone)


def station_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals and round trips of eligible trips."""
    return analytics.station_daily_activity(trips(spark, source_dir))


def top_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten stations with most departures, ranked 1 to 10."""
    return analytics.top_start_stations(trips(spark, source_dir))


def station_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix: trips, mean duration and mean distance per station pair."""
    return analytics.station_pair_flows(trips(spark, source_dir))


def weekly_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean duration by ISO weekday and start hour."""
    return analytics.weekly_hour_profile(trips(spark, source_dir))


def daily_distinct_bikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip day: the exact number of distinct bikes and the number of trips."""
    return analytics.daily_distinct_bikes(trips(spark, source_dir))


def daily_distinct_bikes_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip day: an estimate of distinct bikes (HyperLogLog++)."""
    return analytics.daily_distinct_bikes_approx(trips(spark, source_dir))


def daily_duration_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip day: approximate median, 90th and 99th percentile durations."""
    return analytics.daily_duration_quantiles_approx(trips(spark, source_dir))


def city_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and day: one weather summary, each observation counted once across languages."""
    return analytics.city_daily_weather(weather(spark, source_dir))


def monthly_user_type_mix(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly trips per normalised rider type, with each type's share of the month."""
    days = calendar.stg_date(spark, FLOOR_TS, cfg)
    return analytics.monthly_user_type_mix(trips(spark, source_dir), stored(days), cfg.max_broadcast_rows)


def fiscal_quarter_trips(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips, distance and mean duration per April-based fiscal quarter."""
    days = calendar.stg_date(spark, FLOOR_TS, cfg)
    return analytics.fiscal_quarter_trips(staging.stg_trips(trips(spark, source_dir), FLOOR_TS, cfg), stored(days), cfg.max_broadcast_rows)


def trips_by_weather_condition(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days, trips and trips per day under each day's dominant weather condition."""
    return analytics.trips_by_weather_condition(_daily(spark, source_dir, run_ts, cfg, True)[3])


def temperature_demand_fit(spark: SparkSession, source_dir: str, run_ts=None, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares fit of daily trip counts on daily mean temperature."""
    return analytics.temperature_demand_fit(_daily(spark, source_dir, run_ts, cfg, True)[3])


def bike_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bike and day: trips, ride seconds, distance and distinct start stations."""
    return analytics.bike_daily_usage(trips(spark, source_dir))


def station_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: arrivals minus departures and its running total."""
    return analytics.station_net_flow(trips(spark, source_dir))


def hourly_station_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and hour: the change in bikes present, to time rebalancing runs within the day."""
    return analytics.hourly_station_occupancy(trips(spark, source_dir))


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes moved between rides: each ride that starts elsewhere than where the bike was left."""
    return analytics.bike_relocations(trips(spark, source_dir))


def trip_days_without_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: trip days without a valid weather observation, and their trips."""
    return analytics.trip_days_without_weather(trips(spark, source_dir), weather(spark, source_dir))


def rider_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean distance per rider age band and gender."""
    return analytics.rider_age_profile(trips(spark, source_dir))
