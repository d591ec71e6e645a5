"""A small hand-built mart input that triggers every surprising join and key rule.

Stations: 1 is (40, -74), 2 is (41, -74), 3 is (40, -73) and 9 is (0, 0).
All rows are made up for the test.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from velostar import schemas
from velostar.functions.keys import literal_key
from velostar.plans import dimensions, facts, staging
from velostar.plans.mart import build_mart
from velostar.sources.store import Warehouse

RUN_TS = "2027-01-05 00:00:00"
COORDS = {1: (40.0, -74.0), 2: (41.0, -74.0), 3: (40.0, -73.0), 9: (0.0, 0.0)}
H_MINUS_1 = "1bad6b8cf97131fceab8543e81f7757195fbb1d36b376ee994ad1cf17699c464"
H_UNKNOWN = "23759997b3c59884dc4c0ff5320d6301b0e7f63bf0f6483a7b54d7d43bc5ccd1"


def _trip(row_num, day, start, end, user_type, seconds, valid, dup, rank, load_day):
    row = {f.name: None for f in schemas.TRIPS.fields}
    row.update(row_num=row_num, trip_date=day, user_type=user_type, tripduration_seconds=seconds,
               duration_seconds_calc=seconds, is_valid=valid, is_duplicate=dup, dup_rank=rank,
               load_ts=datetime.combine(load_day, datetime.min.time()))
    for role, station in (("start", start), ("end", end)):
        if station is not None:
            sid, name = station
            row[f"{role}_station_id"] = sid
            row[f"{role}_station_name"] = name
            row[f"{role}_lat"], row[f"{role}_lng"] = COORDS[sid]
    return row


def _weather(time_num, day, wid, main, desc, icon, temp, zoom, valid, rank, load):
    row = {f.name: None for f in schemas.WEATHER.fields}
    row.update(city_id=1, time_num=time_num, weather_date=day, weather_id=wid, weather_main=main,
               weather_desc=desc, weather_icon=icon, temp_k=float(temp), city_zoom=zoom,
               is_valid=valid, dup_rank=rank, load_ts=load)
    return row


@pytest.fixture(scope="module")
def trips(spark):
    d1, d2, d8 = date(2024, 1, 1), date(2024, 1, 2), date(2027, 1, 1)
    rows = [
        _trip(1, d1, (1, "Old"), (2, "North"), "Subscriber", 600, True, False, 1, date(2024, 1, 2)),
        _trip(2, d1, (1, "New"), (1, "New"), "CUSTOMER", 300, True, False, 1, date(2024, 1, 3)),
        _trip(3, d1, (2, "North"), None, None, 900, True, False, 1, date(2024, 1, 2)),
        _trip(4, d1, (3, "East"), (2, "North"), " Subscriber ", 100, True, True, 1, date(2024, 1, 2)),
        _trip(5, d1, (3, "East"), (2, "North"), " Subscriber ", 100, True, True, 2, date(2024, 1, 2)),
        _trip(6, d2, (9, "Bad"), (2, "North"), "Staff", -5, False, False, 1, date(2024, 1, 3)),
        _trip(7, d2, (2, "North"), (1, "New"), "", 1200, True, False, 1, date(2024, 1, 3)),
        _trip(8, d8, (1, "New"), (2, "North"), "Subscriber", 60, True, False, 1, date(2027, 1, 2)),
    ]
    return spark.createDataFrame(rows, schemas.TRIPS)


@pytest.fixture(scope="module")
def weather(spark):
    d1 = date(2024, 1, 1)
    rows = [
        _weather(1, d1, 500, "Rain", "light rain", "10d", 280, 1, True, 1, datetime(2024, 1, 2, 0)),
        _weather(2, d1, 500, "Rain", "light rain", "10n", 282, 1, True, 1, datetime(2024, 1, 2, 1)),
        _weather(3, d1, 800, "Clear", "clear sky", "01d", 284, 1, True, 1, datetime(2024, 1, 2, 2)),
        _weather(4, d1, 800, "Clear", "sky is clear", "01n", 286, 1, True, 1, datetime(2024, 1, 2, 3)),
        _weather(5, d1, 600, "Snow", "light snow", "13d", 0, 1, False, 1, datetime(2024, 1, 2, 4)),
        _weather(1, d1, 500, "Rain", "light rain", "10d", 280, 1, True, 2, datetime(2024, 1, 2, 0)),
        _weather(6, date(2027, 1, 1), 701, "Mist", "mist", "50d", 275, 2, True, 1, datetime(2027, 1, 2, 0)),
    ]
    return spark.createDataFrame(rows, schemas.WEATHER)


DEFAULT_COUNTS = {
    "stg_trips": 7, "stg_weather": 6, "stg_stations": 3, "stg_date": 13514, "stg_trips_daily": 4,
    "stg_trips_daily_weather": 6, "dim_date": 13514, "dim_station": 4, "dim_user_type": 4,
    "dim_city": 3, "dim_weather": 6, "fact_trip": 5, "fact_trips_daily": 5,
}
CORRECTED_COUNTS = dict(DEFAULT_COUNTS, stg_trips_daily=3, stg_trips_daily_weather=3, dim_city=2, fact_trips_daily=3)


@pytest.mark.parametrize("corrected", [False, True])
def test_mart_row_counts(spark, trips, weather, tmp_path, corrected):
    warehouse = Warehouse(spark, str(tmp_path / "mart"))
    build = build_mart(spark, trips, weather, warehouse, RUN_TS, corrected=corrected)
    counts = {r["dataset"]: r["row_count"] for r in build.summary(spark).collect()}
    assert counts == (CORRECTED_COUNTS if corrected else DEFAULT_COUNTS)
    layers = {r["dataset"]: r["layer"] for r in build.summary(spark).collect()}
    assert {n for n, layer in layers.items() if layer == "STAGE"} == {
        "stg_trips", "stg_weather", "stg_stations", "stg_date", "stg_trips_daily", "stg_trips_daily_weather"}
    daily_sum = build.datasets["fact_trips_daily"].agg(F.sum("trip_count")).first()[0]
    assert daily_sum == (5 if corrected else 11)


def test_stations_take_latest_names(spark, trips):
    rows = {r["station_id"]: r for r in staging.stg_stations(trips, RUN_TS).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["station_name"] == "New"
    assert rows[1]["src_load_ts_utc"] == datetime(2027, 1, 2)


def test_weather_mist_is_clear(spark, weather):
    staged = staging.stg_weather(weather, RUN_TS)
    labels = {r["weather_main"]: r["weather_condition"] for r in staged.collect()}
    assert labels["Mist"] == "Clear"
    assert staged.count() == 6


def test_daily_default_values(spark, trips, weather):
    st, sw = staging.stg_trips(trips, RUN_TS), staging.stg_weather(weather, RUN_TS)
    got = {
        (r["date_key"], r["weather_condition"]): (
            r["weather_id"], r["trip_count"], r["avg_duration_sec"], round(r["avg_distance_km"], 4),
            round(r["total_distance_km"], 4), r["avg_temp_k"],
        )
        for r in staging.stg_trips_daily(st, sw, RUN_TS).collect()
    }
    assert got == {
        (20240101, "RAIN"): (500, 3, 600.0, 55.5975, 111.1949, 281.0),
        (20240101, "CLEAR"): (800, 3, 600.0, 55.5975, 111.1949, 285.0),
        (20240102, None): (None, 1, 1200.0, 111.1949, 111.1949, None),
        (20270101, "CLEAR"): (701, 1, 60.0, 111.1949, 111.1949, 275.0),
    }


def test_fact_keys_follow_default_lookups(spark, trips):
    st = staging.stg_trips(trips, RUN_TS)
    stations = dimensions.dim_station(spark, staging.stg_stations(trips, RUN_TS), RUN_TS)
    users = dimensions.dim_user_type(spark, st, RUN_TS)
    assert sorted(r["user_type"] for r in users.collect()) == ["CUSTOMER", "Staff", "Subscriber", "UNKNOWN"]
    fact = facts.fact_trip(st, stations, users, RUN_TS).collect()
    assert len(fact) == 5
    by_duration = {r["tripduration_sec"]: r for r in fact}
    assert by_duration[900]["end_station_sk"] == H_MINUS_1
    non_unknown = [r["tripduration_sec"] for r in fact if r["user_type_sk"] != H_UNKNOWN]
    assert non_unknown == [300]


def test_corrected_fact_keys_resolve(spark, trips):
    st = staging.stg_trips(trips, RUN_TS)
    stations = dimensions.dim_station(spark, staging.stg_stations(trips, RUN_TS), RUN_TS)
    users = dimensions.dim_user_type(spark, st, RUN_TS, corrected=True)
    assert sorted(r["user_type"] for r in users.collect()) == ["CUSTOMER", "STAFF", "SUBSCRIBER", "UNKNOWN"]
    fact = facts.fact_trip(st, stations, users, RUN_TS, corrected=True)
    station_keys = {r["station_sk"] for r in stations.collect()}
    user_keys = {r["user_type_sk"] for r in users.collect()}
    for r in fact.collect():
        assert r["start_station_sk"] in station_keys and r["end_station_sk"] in station_keys
        assert r["user_type_sk"] in user_keys


def test_dimension_members(spark, weather):
    sw = staging.stg_weather(weather, RUN_TS)
    dim = {(r["weather_id"], r["weather_desc"]): r for r in dimensions.dim_weather(spark, sw, RUN_TS).collect()}
    assert dim[(500, "light rain")]["weather_icon"] == "10n"
    assert {k for k in dim if k[0] == 800} == {(800, "clear sky"), (800, "sky is clear")}
    assert (600, "light snow") in dim
    assert dim[(-1, "Unknown")]["weather_sk"] == H_MINUS_1
    city = dimensions.dim_city(spark, sw, RUN_TS).collect()
    real = [r for r in city if r["city_id"] == 1]
    assert len(real) == 2 and len({r["city_sk"] for r in real}) == 1
    corrected = [r for r in dimensions.dim_city(spark, sw, RUN_TS, corrected=True).collect() if r["city_id"] == 1]
    assert [r["city_zoom"] for r in corrected] == [2]
    unknown = [r for r in city if r["city_id"] == -1][0]
    assert unknown["src_load_ts_utc"] == datetime(2027, 1, 5) and unknown["city_name"] == "Unknown"


def test_empty_inputs_build_empty_datasets(spark, tmp_path):
    trips = spark.createDataFrame([], schemas.TRIPS)
    weather = spark.createDataFrame([], schemas.WEATHER)
    build = build_mart(spark, trips, weather, Warehouse(spark, str(tmp_path / "m")), RUN_TS)
    counts = {r["dataset"]: r["row_count"] for r in build.summary(spark).collect()}
    assert counts["fact_trip"] == 0 and counts["dim_station"] == 1 and counts["dim_city"] == 1
    assert counts["dim_date"] == 13514


def test_unknown_keys_are_literal_hashes(spark):
    row = spark.range(1).select(literal_key("-1").alias("a"), literal_key("UNKNOWN").alias("b")).first()
    assert (row["a"], row["b"]) == (H_MINUS_1, H_UNKNOWN)
