"""Known values, schema checks, incremental loads, approximations and plan shape."""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from velostar import schemas
from velostar.config import MartConfig
from velostar.functions.geo import haversine_km
from velostar.functions.labels import weather_condition
from velostar.functions.timezones import to_local
from velostar.plans import calendar, jobs
from velostar.sources.readers import SchemaMismatch, read_trips

# ISO weekday, ISO week, week start, fiscal year, fiscal month, fiscal quarter and true flags.
KNOWN_DAYS = [
    (date(1990, 1, 1), 1, 1, date(1990, 1, 1), 1990, 10, 4, {"is_month_start", "is_quarter_start", "is_year_start"}),
    (date(2021, 1, 3), 7, 53, date(2020, 12, 28), 2021, 10, 4, {"is_weekend"}),
    (date(2024, 2, 29), 4, 9, date(2024, 2, 26), 2024, 11, 4, {"is_month_end"}),
    (date(2024, 3, 31), 7, 13, date(2024, 3, 25), 2024, 12, 4,
     {"is_weekend", "is_month_end", "is_quarter_end", "is_fiscal_year_end"}),
    (date(2024, 4, 1), 1, 14, date(2024, 4, 1), 2025, 1, 1, {"is_month_start", "is_quarter_start", "is_fiscal_year_start"}),
    (date(2024, 12, 30), 1, 1, date(2024, 12, 30), 2025, 9, 3, set()),
    (date(2026, 12, 31), 4, 53, date(2026, 12, 28), 2027, 9, 3, {"is_month_end", "is_quarter_end", "is_year_end"}),
]
FLAGS = ["is_weekend", "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end", "is_year_start",
         "is_year_end", "is_fiscal_year_start", "is_fiscal_year_end"]


def test_calendar_known_days(spark):
    rows = {r["date_day"]: r for r in calendar.stg_date(spark, "2027-01-05 00:00:00").collect()}
    assert len(rows) == 13514
    for day, dow, week, start, fy, fm, fq, flags in KNOWN_DAYS:
        r = rows[day]
        assert (r["day_of_week_iso"], r["week_of_year"], r["week_start_date"]) == (dow, week, start)
        assert (r["fiscal_year"], r["fiscal_month_num"], r["fiscal_quarter"]) == (fy, fm, fq)
        assert {f for f in FLAGS if r[f]} == flags
        assert r["date_key"] == day.year * 10000 + day.month * 100 + day.day
        assert r["fiscal_month_name"] == r["month_name"]
    assert rows[date(2024, 4, 1)]["day_name"] == "Monday" and rows[date(2024, 4, 1)]["day_name_short"] == "Mon"


def test_auckland_wall_time_follows_daylight_saving(spark):
    cases = [
        ("2024-01-02 00:00:00", datetime(2024, 1, 2, 13, 0)),
        ("2024-04-06 13:30:00", datetime(2024, 4, 7, 2, 30)),
        ("2024-04-06 14:30:00", datetime(2024, 4, 7, 2, 30)),
        ("2024-09-28 13:59:00", datetime(2024, 9, 29, 1, 59)),
        ("2024-09-28 14:00:00", datetime(2024, 9, 29, 3, 0)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r["nz"] for r in df.select(to_local("t", "Pacific/Auckland").alias("nz")).collect()]
    assert got == [want for _, want in cases]


def test_distance_known_values(spark):
    df = spark.createDataFrame(
        [(40.0, -74.0, 41.0, -74.0), (40.0, -74.0, 40.0, -74.0), (None, -74.0, 41.0, -74.0), (0.0, 0.0, 0.0, 180.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 6) == 111.194927
    assert got[1] == 0.0 and got[2] is None
    assert got[3] == pytest.approx(np.pi * 6371)


def test_condition_rules(spark):
    pairs = [("Snow", "rain and snow", "Rain"), ("Drizzle", "light drizzle", "Rain"), (None, "RAIN", "Rain"),
             ("Snow", "sleet", "Snow"), ("Clouds", None, "Clouds"), ("Drizzle", None, "Clear"),
             ("Thunderstorm", "thunderstorm", "Clear"), (None, None, "Clear"), ("Mist", "mist", "Clear")]
    df = spark.createDataFrame([(m, d) for m, d, _ in pairs], "weather_main string, weather_desc string")
    assert [r[0] for r in df.select(weather_condition()).collect()] == [c for _, _, c in pairs]


def _write_trips(path, drop=None, retype=None):
    fields = []
    for f in schemas.TRIPS.fields:
        if f.name == drop:
            continue
        t = pa.string() if f.name == retype else {
            "LongType()": pa.int64(), "IntegerType()": pa.int32(), "DoubleType()": pa.float64(),
            "StringType()": pa.string(), "BooleanType()": pa.bool_(), "DateType()": pa.date32(),
            "TimestampNTZType()": pa.timestamp("us"),
        }[repr(f.dataType)]
        fields.append(pa.field(f.name, t))
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), path)


def test_schema_is_enforced_on_read(spark, tmp_path):
    good = str(tmp_path / "good.parquet")
    _write_trips(good)
    assert read_trips(spark, good).columns == [f.name for f in schemas.TRIPS.fields]
    missing = str(tmp_path / "missing.parquet")
    _write_trips(missing, drop="load_ts")
    with pytest.raises(SchemaMismatch, match="missing column load_ts"):
        read_trips(spark, missing)
    retyped = str(tmp_path / "retyped.parquet")
    _write_trips(retyped, retype="bike_id")
    with pytest.raises(SchemaMismatch, match="bike_id"):
        read_trips(spark, retyped)


def test_calendar_target_only_grows(spark, tmp_path):
    target = str(tmp_path / "calendar")
    first = calendar.extend_calendar(spark, target, "2027-01-05 00:00:00")
    assert first.count() == 13514
    assert calendar.extend_calendar(spark, target, "2027-01-06 00:00:00").count() == 0
    later = MartConfig(calendar_end=date(2027, 1, 10))
    added = calendar.extend_calendar(spark, target, "2027-01-07 00:00:00", later)
    assert sorted(r["date_day"] for r in added.collect()) == [date(2027, 1, d) for d in range(1, 11)]
    earlier = MartConfig(calendar_start=date(1980, 1, 1), calendar_end=date(2027, 1, 10))
    assert calendar.extend_calendar(spark, target, "2027-01-08 00:00:00", earlier).count() == 0
    stored = spark.read.parquet(target)
    assert stored.count() == 13524
    assert stored.where(F.col("date_day") <= "2026-12-31").select("dw_load_ts").distinct().count() == 1


def test_fact_append_reruns_append_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "fact")
    first = jobs.append_fact_trip(spark, sf001, path).count()
    assert first == jobs.fact_trip(spark, sf001).count()
    assert jobs.append_fact_trip(spark, sf001, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_a_stopped_fact_load_is_made_good(spark, sf001, tmp_path):
    path = str(tmp_path / "fact")
    rows = jobs.fact_trip(spark, sf001)
    times = sorted({r[0] for r in rows.select("src_load_ts_utc").collect() if r[0] is not None})
    cut = F.lit(times[len(times) // 2].isoformat(sep=" ")).cast("timestamp_ntz")
    jobs.store_fact_trip(rows.where(F.col("src_load_ts_utc") <= cut), path)
    assert jobs.fact_mark(spark, path) == times[len(times) // 2]
    # A load that stopped: some of its newest rows are there, but it was never listed.
    rows.where(F.col("src_load_ts_utc") > cut).sample(0.5, seed=1).write.parquet(f"{path}/load=stopped/trip_month=202701")
    jobs.append_fact_trip(spark, sf001, path)
    assert jobs.fact_mark(spark, path) == times[-1]
    known = rows.where(F.col("src_load_ts_utc").isNotNull()).drop("fact_load_ts_utc", "fact_load_ts_nz")
    stored = jobs.stored_fact(spark, path, rows).select(known.columns)
    assert stored.count() == known.count() and stored.exceptAll(known).count() == 0
    above = jobs.stored_fact(spark, path, rows).where(F.col("src_load_ts_utc") > cut)
    assert "GreaterThan(src_load_ts_utc" in _plan(above)


def test_calendar_days_arrive_in_one_file(spark, tmp_path):
    calendar.extend_calendar(spark, str(tmp_path / "calendar"), "2027-01-05 00:00:00")
    assert len(list((tmp_path / "calendar").glob("part-*"))) == 1


def test_every_file_and_named_table_is_checked(spark, sf001, tmp_path):
    good = spark.read.parquet(f"{sf001}/bike_trips.parquet").limit(20)
    for name, bad in {"lacks": good.drop("load_ts"), "retypes": good.withColumn("gender", F.col("gender").cast("string"))}.items():
        good.coalesce(1).write.parquet(str(tmp_path / name))
        bad.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        with pytest.raises(SchemaMismatch):
            read_trips(spark, str(tmp_path / name))
    good.write.mode("overwrite").saveAsTable("trips_by_name")
    assert read_trips(spark, "trips_by_name").count() == 20


def test_stored_fact_is_month_folders_sorted_by_day(spark, tmp_path):
    path = str(tmp_path / "fact")
    # Made-up fact rows for the test: two months, a repeated day, a NULL and a -1 date key.
    rows = [(20240131, 1), (20240101, 2), (20240215, 3), (20240101, 4), (None, 5), (-1, 6)]
    fact = spark.createDataFrame(rows, "date_key int, trip int").withColumn("src_load_ts_utc", F.lit(None).cast("timestamp_ntz"))
    jobs.store_fact_trip(fact, path)
    folders = sorted(p.name for p in (tmp_path / "fact").glob("load=*/trip_month=*"))
    assert folders == ["trip_month=0", "trip_month=202401", "trip_month=202402", "trip_month=__HIVE_DEFAULT_PARTITION__"]
    stored = jobs.stored_fact(spark, path, fact)
    assert stored.columns == ["date_key", "trip", "src_load_ts_utc"]
    assert sorted(stored.collect(), key=lambda r: r["trip"]) == sorted(fact.collect(), key=lambda r: r["trip"])
    january = spark.read.parquet(path).where(F.col("trip_month") == 202401)
    assert "PartitionFilters: [isnotnull(trip_month" in january._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["date_key"] for r in january.collect()) == [20240101, 20240101, 20240131]


def test_partitioned_write_rebalances_before_writing(spark):
    from velostar.plans import facts
    from velostar.sources.store import clustered

    df = spark.range(10).select((F.lit(20240101) + F.col("id")).cast("int").alias("date_key"))
    plan = _plan(clustered(df, facts.fact_trip_layout(), facts.FACT_TRIP_SORT))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_upsert_replaces_only_once_complete(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    merged = jobs.station_upsert(spark, sf001, root=root)
    assert merged.groupBy("station_id").count().where("count > 1").count() == 0
    again = jobs.station_upsert(spark, sf001, root=root)
    assert again.count() == merged.count()
    assert spark.table("mart.dim_station").count() == merged.count()


def test_distinct_bikes_estimate_within_error(spark, sf01):
    exact = {r["trip_date"]: r["distinct_bikes"] for r in jobs.daily_distinct_bikes(spark, sf01).collect()}
    approx = {r["trip_date"]: r["approx_distinct_bikes"] for r in jobs.daily_distinct_bikes_approx(spark, sf01).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[d] - n) / n if n else float(approx[d] != 0) for d, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    again = {r["trip_date"]: r["approx_distinct_bikes"] for r in jobs.daily_distinct_bikes_approx(spark, sf01).collect()}
    assert again == approx


def test_duration_quantiles_hold_their_rank_bound(spark, sf01):
    trips = jobs.trips(spark, sf01)
    eligible = trips.where("dup_rank = 1 AND is_valid AND NOT is_duplicate AND trip_date IS NOT NULL "
                           "AND tripduration_seconds IS NOT NULL")
    by_day = {}
    for r in eligible.select("trip_date", "tripduration_seconds").collect():
        by_day.setdefault(r[0], []).append(r[1])
    for r in jobs.daily_duration_quantiles_approx(spark, sf01).collect():
        values = sorted(by_day[r["trip_date"]])
        n = len(values)
        assert r["trips"] == n
        assert r["p50_duration_sec"] <= r["p90_duration_sec"] <= r["p99_duration_sec"]
        for q, v in ((0.5, r["p50_duration_sec"]), (0.9, r["p90_duration_sec"]), (0.99, r["p99_duration_sec"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_temperature_fit_matches_least_squares(spark, sf01):
    days = jobs.stg_trips_daily_corrected(spark, sf01).where("trip_date IS NOT NULL AND avg_temp_k IS NOT NULL")
    pts = [(r["avg_temp_k"], r["trip_count"]) for r in days.collect()]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    fit = jobs.temperature_demand_fit(spark, sf01).first()
    assert fit["days"] == len(pts)
    assert fit["slope_trips_per_kelvin"] == pytest.approx(slope, rel=1e-6)
    assert fit["intercept_trips"] == pytest.approx(intercept, rel=1e-6)
    assert fit["r_squared"] == pytest.approx(r2, rel=1e-6)


def test_corrected_mart_invariants_hold(spark, sf01):
    report = {r["check_name"]: (r["passed"], r["bad_rows"]) for r in jobs.mart_invariants(spark, sf01).collect()}
    assert len(report) == 7
    assert all(passed for passed, _ in report.values()), report


def test_orphan_keys_match_anti_joins(spark, sf01):
    ts = jobs.resolve_run_ts(spark, sf01)
    fact = jobs.fact_trip(spark, sf01, ts)
    stations = jobs.dim_station(spark, sf01, ts)
    users = jobs.dim_user_type(spark, sf01, ts)
    got = {r["key_kind"]: (r["orphan_rows"], r["orphan_keys"]) for r in jobs.orphan_fact_keys(spark, sf01, ts).collect()}

    def orphans(col, dim, key):
        rows = fact.join(dim.select(F.col(key).alias(col)), col, "left_anti")
        return rows.count(), rows.select(col).where(F.col(col).isNotNull()).distinct().count()

    assert got["start_station_sk"] == orphans("start_station_sk", stations, "station_sk")
    assert got["end_station_sk"] == orphans("end_station_sk", stations, "station_sk")
    assert got["user_type_sk"] == orphans("user_type_sk", users, "user_type_sk")
    late = fact.where((F.col("trip_date") > "2026-12-31") | F.col("trip_date").isNull())
    late_keys = late.select("date_key").where(F.col("date_key").isNotNull()).distinct().count()
    assert got["trip_date_key"] == (late.count(), late_keys)
    assert set(got) == {"start_station_sk", "end_station_sk", "user_type_sk", "trip_date_key", "weather_sk", "daily_date_key"}


def test_mart_build_summary_counts(spark, sf001, tmp_path):
    summary = {r["dataset"]: r["row_count"] for r in jobs.mart_build(spark, sf001, root=str(tmp_path / "m")).collect()}
    assert summary["stg_trips"] == jobs.stg_trips(spark, sf001).count()
    assert summary["fact_trip"] == jobs.fact_trip(spark, sf001).count()
    assert summary["fact_trips_daily"] == jobs.fact_trips_daily(spark, sf001).count()
    assert summary["stg_date"] == summary["dim_date"] == 13514
    corrected = {r["dataset"]: r["row_count"] for r in jobs.mart_build_corrected(spark, sf001, root=str(tmp_path / "c")).collect()}
    assert corrected["fact_trips_daily"] == corrected["stg_trips_daily"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_as_written(monkeypatch):
    """Jobs return the frame that they would store."""
    monkeypatch.setattr(jobs, "_keep", lambda df, *_, **__: df)


def test_trip_fact_plan_broadcasts_and_prunes(spark, sf01, plans_as_written):
    plan = _plan(jobs.fact_trip(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bike_trips" in line]
    assert scans and all("raw_record" not in s for s in scans)
    assert all("EqualTo(dup_rank,1)" in s and "PushedFilters" in s for s in scans)


def test_no_python_in_any_batch_plan(spark, sf001, plans_as_written):
    for job in (jobs.stg_trips_daily, jobs.dim_weather, jobs.station_daily_activity, jobs.dup_flag_audit,
                jobs.daily_duration_quantiles_approx, jobs.city_daily_weather):
        assert "Python" not in _plan(job(spark, sf001))


def test_station_latest_uses_hash_aggregation_on_trips(spark, sf001, plans_as_written):
    plan = _plan(jobs.stg_stations(spark, sf001))
    above_scan = [line for line in plan.split("FileScan")[0].splitlines() if "Aggregate" in line]
    assert "HashAggregate" in above_scan[-1]


def test_latest_by_hot_key_matches_brute_force(spark):
    from velostar.operators.latest import latest_by

    # Made-up station sightings for the test: station 1 holds 40% of the rows.
    rng = np.random.default_rng(7)
    names = ["Hub", "Hub St", None, "Pier"]
    rows = []
    for i in range(1200):
        key = 1 if i % 5 < 2 else (None if i % 97 == 0 else int(rng.integers(2, 40)))
        order = None if i % 31 == 0 else int(rng.integers(0, 6))
        name = names[int(rng.integers(0, len(names)))]
        lat = None if i % 13 == 0 else float(rng.integers(0, 3))
        rows.append((key, order, name, lat))
    df = spark.createDataFrame(rows, "station_id int, load_ts int, station_name string, lat double")
    got = {r["station_id"]: tuple(r) for r in latest_by(df, ["station_id"], "load_ts", ["station_name", "lat"]).collect()}

    def rank(value):
        return (value is not None, value if value is not None else 0)

    expected = {}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        best = max(group, key=lambda r: (rank(r[1]), rank(r[2]), rank(r[3])))
        top = max((r[1] for r in group if r[1] is not None), default=None)
        expected[key] = (key, best[2], best[3], top)
    assert sum(1 for r in rows if r[0] == 1) / len(rows) >= 0.4
    assert got == expected
    plan = _plan(latest_by(df, ["station_id"], "load_ts", ["station_name", "lat"]))
    first_over_rows = [line for line in plan.split("Scan")[0].splitlines() if "Aggregate" in line or "Window" in line]
    assert "HashAggregate" in first_over_rows[-1]
