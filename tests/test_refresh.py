"""A refreshed mart equals a full build, also after a stop between two tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from velostar.plans import jobs, refresh
from velostar.plans.mart import build_mart
from velostar.sources.store import MART, Warehouse

RUN_TS, MARK = "2027-06-01 00:00:00", "2026-06-30 00:00:00"
TABLES = ("dim_date", "dim_station", "dim_user_type", "dim_city", "dim_weather", "fact_trip", "fact_trips_daily")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_mart_equals_a_full_build(spark, request, tmp_path, monkeypatch, folder):
    source_dir = request.getfixturevalue(folder)
    sources = jobs.trips(spark, source_dir), jobs.weather(spark, source_dir)
    full = {name: normalise(df.collect()) for name, df in build_mart(spark, *sources, Warehouse(spark, str(tmp_path / "full")), RUN_TS, corrected=True).datasets.items()}
    old = [df.where(F.col("load_ts").isNull() | (F.col("load_ts") <= F.lit(MARK).cast("timestamp_ntz"))) for df in sources]
    before = {name: df.count() for name, df in build_mart(spark, *old, Warehouse(spark, str(tmp_path / "mart")), RUN_TS, corrected=True).datasets.items()}
    run = lambda mark: {r["dataset"]: tuple(r)[1:] for r in refresh.refresh_mart(spark, *sources, Warehouse(spark, str(tmp_path / "mart")), mark, RUN_TS).collect()}

    if folder == "sf001":  # the run stops once the trips are appended
        monkeypatch.setattr(refresh, "days_anew", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(MARK)
        monkeypatch.undo()
        assert run(MARK)["fact_trip"][1] == 0
    else:
        report = run(MARK)
        assert {name: row[0] for name, row in report.items()} == {name: before[name] for name in TABLES}
        assert all(row[0] + row[1] == row[3] for row in report.values())
        assert report["fact_trip"][1] > 0 and report["fact_trips_daily"][2] > 0 and report["dim_station"][2] > 0
    for name in TABLES:
        table = spark.newSession().table(f"{MART}.{name}").drop("trip_month")
        assert normalise(table.collect()) == full[name], name
    latest = jobs.latest_load(*sources)
    assert all(row[1:3] == (0, 0) for row in run(latest).values())
