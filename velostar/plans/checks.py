"""Load monitoring and mart validation.

Every check aggregates before it joins: fact keys are counted per key before
they meet the dimension keys, and per-file and per-hash reports reduce the
rows with partial aggregation, so a hot file, hash or key never collects its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.labels import dim_user_type_form, fact_user_type_form
from velostar.operators.incremental import FLOOR_TS, high_water_mark
from velostar.operators.lookups import bounded_broadcast
from velostar.operators.quality import first_copies

ORPHAN_KINDS = ("start_station_sk", "end_station_sk", "user_type_sk", "trip_date_key", "weather_sk", "daily_date_key")


def _pairs(df: DataFrame, pairs: list[tuple[str, object]]) -> DataFrame:
    """Stack (kind, key) pairs of each row into rows, in one scan."""
    structs = [
        F.struct(F.lit(kind).alias("key_kind"), (F.col(c) if isinstance(c, str) else c).cast("string").alias("key"))
        for kind, c in pairs
    ]
    return df.select(F.inline(F.array(*structs)))


def orphan_fact_keys(
    spark: SparkSession,
    fact_trip: DataFrame,
    fact_trips_daily: DataFrame,
    dim_station: DataFrame,
    dim_user_type: DataFrame,
    dim_date: DataFrame,
    dim_weather: DataFrame,
) -> DataFrame:
    """Per key kind: fact rows whose key is NULL or matches no dimension key, and such keys."""
    used = _pairs(
        fact_trip,
        [("start_station_sk", "start_station_sk"), ("end_station_sk", "end_station_sk"),
         ("user_type_sk", "user_type_sk"), ("trip_date_key", "date_key")],
    ).unionByName(_pairs(fact_trips_daily, [("weather_sk", "weather_sk"), ("daily_date_key", "date_key")]))
    counted = used.groupBy("key_kind", "key").agg(F.count(F.lit(1)).alias("n"))
    known = (
        _pairs(dim_station, [("start_station_sk", "station_sk"), ("end_station_sk", "station_sk")])
        .unionByName(_pairs(dim_user_type, [("user_type_sk", "user_type_sk")]))
        .unionByName(_pairs(dim_date, [("trip_date_key", "date_key"), ("daily_date_key", "date_key")]))
        .unionByName(_pairs(dim_weather, [("weather_sk", "weather_sk")]))
        .where(F.col("key").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    orphans = counted.join(known, ["key_kind", "key"], "left").where(F.col("_known").isNull())
    per_kind = orphans.groupBy("key_kind").agg(
        F.sum("n").alias("orphan_rows"), F.count("key").alias("orphan_keys")
    )
    kinds = spark.createDataFrame([(k,) for k in ORPHAN_KINDS], "key_kind string")
    return kinds.join(per_kind, "key_kind", "left").select(
        "key_kind",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys"),
    )


def _check(name: str, bad: DataFrame) -> DataFrame:
    """A one-row check from a one-row frame holding ``bad_rows``."""
    bad_rows = F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint")
    return bad.select(F.lit(name).alias("check_name"), (bad_rows == 0).alias("passed"), bad_rows.alias("bad_rows"))


def _shared_key_rows(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("bad_rows"))


def mart_invariants_of(datasets: dict[str, DataFrame], max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Validate a corrected mart given its datasets by name."""
    stations = datasets["dim_station"]
    users = datasets["dim_user_type"]
    fact = datasets["fact_trip"]
    station_keys = bounded_broadcast(stations.select(F.col("station_sk").alias("_sk")).distinct(), max_broadcast_rows)
    user_keys = bounded_broadcast(users.select(F.col("user_type_sk").alias("_uk")).distinct(), max_broadcast_rows)
    resolved = (
        fact.join(station_keys.withColumn("_s", F.lit(1)), F.col("start_station_sk") == F.col("_sk"), "left")
        .drop("_sk")
        .join(station_keys.withColumn("_e", F.lit(1)), F.col("end_station_sk") == F.col("_sk"), "left")
        .join(user_keys.withColumn("_u", F.lit(1)), F.col("user_type_sk") == F.col("_uk"), "left")
    )
    lost = F.col("_s").isNull() | F.col("_e").isNull() | F.col("_u").isNull()
    trips = resolved.agg(F.count_if(lost).alias("bad_rows"), F.count(F.lit(1)).alias("n")).checkpoint()  # one pass over the fact
    unresolved = trips.select("bad_rows")
    dates = datasets["dim_date"].agg(
        (F.datediff(F.max("date_day"), F.min("date_day")) + 1 - F.count_distinct("date_day")).alias("bad_rows")
    )
    rows_and_counts = trips.select(F.col("n").alias("_row"), F.lit(0).cast("bigint").alias("_count")).unionByName(
        datasets["fact_trips_daily"].select(F.lit(0).alias("_row"), F.col("trip_count").cast("bigint").alias("_count"))
    )
    totals = rows_and_counts.agg(F.abs(F.sum("_count") - F.sum("_row")).alias("bad_rows"))
    checks = [
        _check("station_sk_unique", _shared_key_rows(stations, "station_sk")),
        _check("user_type_sk_unique", _shared_key_rows(users, "user_type_sk")),
        _check("city_sk_unique", _shared_key_rows(datasets["dim_city"], "city_sk")),
        _check("weather_sk_unique", _shared_key_rows(datasets["dim_weather"], "weather_sk")),
        _check("trip_keys_resolve", unresolved),
        _check("calendar_gap_free", dates),
        _check("daily_totals_match", totals),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _row_fingerprint(df: DataFrame) -> F.Column:
    """A 64-bit fingerprint of the whole row, NULL positions included.

    Used only to tell rows apart within one content-hash group, where a
    collision between two different rows is vanishingly unlikely.
    """
    cols = [F.col(c) for c in df.columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def dup_flag_audit_of(df: DataFrame, source: str) -> DataFrame:
    """Duplicate flags against the rows present, per content hash of one source."""
    rows = df.where(F.col("row_hash").isNotNull()).select(
        "row_hash", _row_fingerprint(df).alias("_fp"), "dup_rank", "dup_count", "is_duplicate"
    )
    distinct_rows = rows.groupBy("row_hash", "_fp", "dup_rank", "dup_count", "is_duplicate").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_hash = distinct_rows.groupBy("row_hash").agg(
        F.sum("copies").alias("rows"),
        F.max("dup_count").alias("max_dup_count"),
        F.min("dup_count").alias("_min_dup_count"),
        F.sum(F.when(F.col("dup_rank") == 1, F.col("copies")).otherwise(0)).alias("first_copies"),
        F.sum(F.when(F.col("is_duplicate"), F.col("copies")).otherwise(0)).alias("flagged_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("dup_rank") == 1, 1).otherwise(0)).alias("_distinct_first"),
        F.max(
            (F.col("dup_rank").isNull() | F.col("dup_count").isNull() | F.col("is_duplicate").isNull()).cast("int")
        ).alias("_null_flag"),
    )
    flagged = per_hash.where((F.col("rows") > 1) | (F.col("max_dup_count") > 1))
    consistent = (
        (F.col("_distinct_first") == 1)
        & (F.col("_min_dup_count") == F.col("_distinct"))
        & (F.col("max_dup_count") == F.col("_distinct"))
        & (F.col("_null_flag") == 0)
    )
    return flagged.select(
        F.lit(source).alias("source"),
        "row_hash",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("max_dup_count").cast("int").alias("max_dup_count"),
        F.col("first_copies").cast("bigint").alias("first_copies"),
        F.col("flagged_rows").cast("bigint").alias("flagged_rows"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def dup_flag_audit(trips: DataFrame, weather: DataFrame) -> DataFrame:
    return dup_flag_audit_of(trips, "bike_trips").unionByName(dup_flag_audit_of(weather, "city_weather"))


def load_quality_of(df: DataFrame, source: str) -> DataFrame:
    """Per file of one source: row, validity, copy and flag counts and load-time range.

    Distinct error reasons are counted from a first grouping by file and
    reason, so no aggregate needs a per-group set.
    """
    by_reason = df.groupBy("file_name", "error_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("is_valid"), 1).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(F.col("is_valid").isNull(), 1).otherwise(0)).alias("unknown_validity_rows"),
        F.sum(F.when(F.col("dup_rank") == 1, 1).otherwise(0)).alias("first_copies"),
        F.sum(F.when(F.col("is_duplicate"), 1).otherwise(0)).alias("flagged_duplicates"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
    )
    per_file = by_reason.groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "invalid_rows", "unknown_validity_rows", "first_copies", "flagged_duplicates")],
        F.count("error_reason").cast("bigint").alias("error_reasons"),
        F.min("first_load_ts").alias("first_load_ts"),
        F.max("last_load_ts").alias("last_load_ts"),
    )
    return per_file.select(
        F.lit(source).alias("source"), "file_name", "rows", "invalid_rows", "unknown_validity_rows",
        "first_copies", "flagged_duplicates", "error_reasons", "first_load_ts", "last_load_ts",
    )


def load_quality_report(trips: DataFrame, weather: DataFrame) -> DataFrame:
    return load_quality_of(trips, "bike_trips").unionByName(load_quality_of(weather, "city_weather"))


def high_water_marks(trips: DataFrame, weather: DataFrame, calendar: DataFrame, stations: DataFrame) -> DataFrame:
    """The high-water mark of each source and target; 1900-01-01 when empty."""
    marks = [
        ("bike_trips", trips, "load_ts"),
        ("city_weather", weather, "load_ts"),
        ("calendar_loaded", calendar, "date_day"),
        ("station_loaded", stations, "src_load_ts_utc"),
    ]
    out = None
    for name, df, col in marks:
        one = high_water_mark(df.select(col), col, FLOOR_TS).select(F.lit(name).alias("source"), "high_water_mark")
        out = one if out is None else out.unionByName(one)
    return out


def user_type_forms(trips: DataFrame) -> DataFrame:
    """Every raw rider type with its dimension form and fact lookup form.

    ``forms_match`` says whether the fact form equals a form the rider-type
    dimension holds (the dimension forms of first-copy rows).
    """
    raw = trips.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max((F.col("dup_rank") == 1).cast("int")).alias("_first"),
    )
    raw = raw.select(
        F.col("user_type").alias("raw_user_type"),
        dim_user_type_form("user_type").alias("dim_form"),
        fact_user_type_form("user_type").alias("fact_form"),
        "row_count",
        "_first",
    )
    held = raw.where(F.col("_first") == 1).select(F.col("dim_form").alias("_held")).distinct()
    return raw.join(held, F.col("fact_form") == F.col("_held"), "left").select(
        "raw_user_type", "dim_form", "fact_form", F.col("row_count").cast("bigint"),
        F.col("_held").isNotNull().alias("forms_match"),
    )


def duration_mismatches(trips: DataFrame) -> DataFrame:
    """First-copy trips whose reported duration disagrees with the recomputed one or the span."""
    span = F.timestamp_diff("SECOND", F.col("start_time"), F.col("stop_time"))
    rows = first_copies(trips).select(
        "file_name", "row_num", "trip_date", "tripduration_seconds", "duration_seconds_calc",
        span.cast("bigint").alias("span_seconds"),
    )
    differs = F.coalesce(F.col("tripduration_seconds") != F.col("duration_seconds_calc"), F.lit(False)) | F.coalesce(
        F.col("tripduration_seconds") != F.col("span_seconds"), F.lit(False)
    )
    return rows.where(differs).withColumn(
        "difference_seconds", F.col("tripduration_seconds") - F.col("duration_seconds_calc")
    )


def late_arrivals(trips: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load day: rows loaded, rows at least ``late_days`` after their trip date, largest lag."""
    rows = trips.where(F.col("load_ts").isNotNull()).select(
        F.to_date("load_ts").alias("load_date"), F.datediff(F.to_date("load_ts"), F.col("trip_date")).alias("lag")
    )
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.sum(F.when(F.col("lag") >= late_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
