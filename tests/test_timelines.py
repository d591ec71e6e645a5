"""Latest earlier marks, stock alerts and bikes on the road against brute force, over rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from velostar.operators.timeline import with_latest
from velostar.plans import timelines
from velostar.plans.jobs import schemas

START = datetime(2026, 3, 1)


@pytest.mark.parametrize("max_broadcast_rows", [100_000, 0])
def test_latest_mark_is_carried_over_long_gaps(spark, max_broadcast_rows):
    draw = random.Random(5)
    moment = lambda: START + timedelta(hours=draw.choice([0, 1, 2, 400, 3000]), minutes=draw.randrange(90))
    marks = {(draw.choice("aab"), moment()): i for i in range(40)}
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), moment() if i % 9 else None) for i in range(400)] + [(400, "a", START - timedelta(days=900))]
    table = spark.createDataFrame([(k, at, i) for (k, at), i in marks.items()], "k string, seen timestamp_ntz, mark int")
    asked = spark.createDataFrame(rows, "id int, k string, at timestamp_ntz").repartition(4)
    found = with_latest(asked, "at", table, "seen", 5, ["k"], max_broadcast_rows=max_broadcast_rows).collect()

    def expected(key, at):
        earlier = [(seen, i) for (k, seen), i in marks.items() if k == key and at is not None and seen <= at]
        return max(earlier) if earlier else None

    assert len(found) == len(rows)
    assert {r["id"]: tuple(r["latest"]) if r["latest"] else None for r in found} == {i: expected(k, at) for i, k, at in rows}
    assert with_latest(asked, "at", table.where("false"), "seen", 5, ["k"]).where("latest is not null").count() == 0


def made_up_rides(spark, rides):
    """First-copy rides from (bike, start, stop, start station, end station)."""
    given = spark.createDataFrame(rides, "bike long, a timestamp_ntz, b timestamp_ntz, c long, d long")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.TRIPS.fields} | {
        "bike_id": F.col("bike"), "start_time": F.col("a"), "stop_time": F.col("b"), "start_station_id": F.col("c"), "end_station_id": F.col("d"),
        "dup_rank": F.lit(1), "is_valid": F.lit(True), "is_duplicate": F.lit(False),
    }
    return given.select(*(c.alias(name) for name, c in columns.items()))


def test_peak_of_rides_over_midnight_and_quiet_days(spark):
    at = lambda day, hour=0: datetime(2026, 3, day, hour)
    rides = [
        (1, at(1, 22), at(2, 3), 1, 2), (1, at(1, 22), at(2, 3), 1, 2),  # delivered twice
        (2, at(1, 23), at(2), 1, 2), (2, at(2), at(2, 1), 2, 1),  # handed back and taken at midnight
        (3, at(4, 8), at(8, 9), 5, 5), (4, at(8, 9), at(8, 10), 5, 1), (5, at(12, 5), at(12, 5), 1, 1), (6, at(13), at(12), 1, 1), (7, None, at(14), 1, 1), (8, at(20, 1), at(21), 1, 1),
    ]
    found = {r["use_date"]: (r["peak_bikes"], r["peak_from"]) for r in timelines.peak_use(made_up_rides(spark, rides)).collect()}
    assert found == {
        date(2026, 3, 1): (2, at(1, 23)), date(2026, 3, 2): (2, at(2)), date(2026, 3, 4): (1, at(4, 8)), date(2026, 3, 5): (1, at(5)),
        date(2026, 3, 6): (1, at(6)), date(2026, 3, 7): (1, at(7)), date(2026, 3, 8): (1, at(8)), date(2026, 3, 20): (1, at(20, 1)),
    }


def test_alerts_of_a_busy_station(spark):
    at = lambda minute: START + timedelta(minutes=minute)
    # The hub holds most rides. At minute 5 four bikes leave and three come; at minute 9 it is counted anew.
    rides = [(i, at(5), at(900), 7, 8) for i in range(4)] + [(i, at(1), at(5), 9, 7) for i in range(3)] + [(9, at(9), None, 7, None), (10, at(12), at(13), 7, None)] * 2
    counts = [(1, 7, at(0), 3, 10), (2, 7, at(9), 9, 10), (3, 7, at(9), 4, 10), (4, 8, at(0), 6, 9), (5, 9, at(2), None, 9), (6, 9, at(3), 1, 2)]
    table = spark.createDataFrame(counts, schemas.STATION_COUNTS)
    found = {tuple(r) for r in timelines.stock_alerts(made_up_rides(spark, rides), table, 2).collect()}
    assert found == {
        (7, at(0), "EMPTY", at(5), 2, 10), (7, at(9), "EMPTY", at(12), 2, 10), (8, at(0), "FULL", at(900), 10, 9),
        (9, at(3), "EMPTY", at(3), 1, 2), (9, at(3), "FULL", at(3), 1, 2),
    }
