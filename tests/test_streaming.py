"""Streaming jobs: files arrive in load order, the job stops and restarts, the result is whole.

The trip table is cut by load time into files that land in two waves; each
wave is processed by a separate run over the same checkpoint, as after a stop.
A third run with nothing new must change nothing.
"""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, normalise
from velostar.plans import analytics, jobs, staging
from velostar.plans.sql import reference_sql
from velostar.streaming import hourly
from velostar.streaming import jobs as streams

CHUNKS = 6


def _land(source_file: str, landing: str, chunks: range) -> None:
    table = pq.read_table(source_file)
    table = table.sort_by([("load_ts", "ascending")])
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in chunks:
        part = table.slice(i * n // CHUNKS, (i + 1) * n // CHUNKS - i * n // CHUNKS)
        pq.write_table(part, os.path.join(landing, f"trips_{i:03d}.parquet"))


@pytest.fixture
def landing(tmp_path, sf01):
    source = os.path.join(sf01, "bike_trips.parquet")
    folder = str(tmp_path / "landing")
    _land(source, folder, range(0, 3))
    return source, folder


def _same(a, b):
    assert a.columns == b.columns
    assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


def _waves(run, source, folder):
    first = run().count()
    _land(source, folder, range(3, CHUNKS))
    second = run()
    again = run()
    return first, second, again


def test_trips_staging_survives_restart(spark, sf01, landing, tmp_path):
    source, folder = landing
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        return streams.stream_trips_staging(spark, folder, out, ckpt, max_files_per_trigger=1)

    first, final, again = _waves(run, source, folder)
    batch = streams.staged_trip_rows(jobs.trips(spark, sf01))
    assert 0 < first < batch.count()
    _same(final, batch)
    assert again.count() == batch.count()


def test_daily_rollup_upserts_late_rows(spark, sf01, landing, tmp_path):
    source, folder = landing
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        return streams.stream_daily_rollup(spark, folder, out, ckpt, max_files_per_trigger=2)

    _, final, again = _waves(run, source, folder)
    batch = analytics.daily_trip_rollup(jobs.trips(spark, sf01))
    _same(final, batch)
    _same(again, batch)
    assert final.groupBy("trip_date").count().where("count > 1").count() == 0


def test_keyed_sink_keeps_recent_versions_of_its_own_run(spark, sf01, tmp_path):
    source = os.path.join(sf01, "bike_trips.parquet")
    folder = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        return streams.stream_daily_rollup(spark, folder, out, ckpt, max_files_per_trigger=1)

    def batches():
        return sorted(int(name.split("_")[1]) for name in os.listdir(out) if name.startswith("version_"))

    _land(source, folder, range(0, 2))
    run()
    assert batches() == [0, 1]
    _land(source, folder, range(2, CHUNKS))
    final = run()
    assert batches() == [0, 1, 3, 4, 5]
    _same(final, analytics.daily_trip_rollup(jobs.trips(spark, sf01)))


def test_station_latest_never_regresses(spark, sf01, landing, tmp_path):
    source, folder = landing
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        return streams.stream_station_latest(spark, folder, out, ckpt, max_files_per_trigger=2)

    _, final, _ = _waves(run, source, folder)
    batch = staging.latest_stations(jobs.trips(spark, sf01)).select(
        "station_id", "station_name", "lat", "lon", "src_load_ts_utc"
    )
    _same(final, batch)


def test_fact_stream_matches_corrected_fact(spark, sf01, landing, tmp_path):
    source, folder = landing
    ds = jobs.corrected_datasets(spark, sf01)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        return streams.stream_fact_trip(
            spark, folder, ds["dim_station"], ds["dim_user_type"], out, ckpt, max_files_per_trigger=2
        )

    _, final, _ = _waves(run, source, folder)
    batch = ds["fact_trip"].drop("fact_load_ts_utc", "fact_load_ts_nz")
    _same(final, batch)


def test_hours_close_and_late_trips_are_counted_apart(spark, sf01, landing, tmp_path):
    source, folder = landing
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    expected = reference_sql("stream_hourly_trips")

    def run():
        return hourly.stream_hourly_trips(spark, folder, out, ckpt, max_files_per_trigger=1)

    _, final, again = _waves(run, source, folder)
    assert_same(final, sf01, expected)
    assert_same(again, sf01, expected)
    assert_same(hourly.stream_hourly_trips(spark, folder, f"{out}-once", f"{ckpt}-once"), sf01, expected)  # one batch
    assert spark.read.schema(hourly.APART).parquet(f"{out}/apart").where("late").count() == final.agg({"late_trips": "sum"}).first()[0] > 0
    open_hours = spark.read.format("statestore").load(f"{ckpt}/hours").count()
    assert 0 < open_hours < 0.5 * final.count()


def test_weather_staging_single_file(spark, sf01, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = os.path.join(sf01, "city_weather.parquet")
    final = streams.stream_weather_staging(spark, source, out, ckpt)
    again = streams.stream_weather_staging(spark, source, out, ckpt)
    batch = streams.staged_weather_rows(jobs.weather(spark, sf01))
    _same(final, batch)
    assert again.count() == batch.count()
