"""Truck runs against brute force and their own limits; rides, counts and places are made up for the tests."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_timelines import made_up_rides
from velostar import schemas
from velostar.operators.transport import cheapest_flows, even_out
from velostar.plans import rebalancing
from velostar.plans.jobs import trips
from velostar.sources.readers import read_checked


def test_flows_cost_no_more_than_any_assignment():
    draw = np.random.default_rng(3)
    for _ in range(60):
        supply, demand = draw.integers(0, 4, 3), draw.integers(0, 4, 4)
        cost = draw.integers(0, 6, (3, 4)) * draw.choice([1.0, 0.1])
        givers, takers = np.repeat(np.arange(3), supply), np.repeat(np.arange(4), demand)
        if len(givers) > min(len(takers), 5) or len(takers) > 8:
            continue
        flow = cheapest_flows(cost, supply, demand)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= demand).all()
        least = min(cost[givers, list(order)].sum() for order in itertools.permutations(takers, len(givers)))
        assert (flow * cost).sum() == pytest.approx(least)


def test_stock_counts_changes_up_to_the_moment(spark):
    at = lambda minute: datetime(2026, 3, 1) + timedelta(minutes=minute)
    rides = [
        (1, at(10), at(20), 1, 2), (2, at(10), at(60), 1, 2), (3, at(11), at(61), 1, 2),  # the last one comes after the moment
        (4, at(5), at(12), 3, 1), (5, at(30), None, 3, None), (6, at(30), at(40), 3, 4), (7, at(30), at(41), None, 4),
    ]
    counts = [(1, 1, at(0), 30, 40), (2, 1, at(10), 9, 21), (3, 1, at(99), 0, 21), (4, 2, at(15), 9, 10), (5, 3, at(29), 1, 7), (6, 3, at(30), None, 7), (7, 5, at(61), 1, 7), (8, 6, at(1), 3, 8)]
    found = rebalancing.stock_at(made_up_rides(spark, rides), spark.createDataFrame(counts, schemas.STATION_COUNTS), at(60)).collect()
    assert {tuple(r) for r in found} == {(1, 21, 9), (2, 10, 10), (3, 7, 0), (6, 8, 3)}


def made_up_places(spark, more: int):
    draw = random.Random(more)
    rows = [(i, 40.7 + draw.gauss(0, 0.05), -74 + draw.gauss(0, 0.05), draw.randint(-9, 9) + more) for i in range(160)]
    return spark.createDataFrame([*rows, (900, 0.0, 0.0, -2), (901, rows[0][1], rows[0][2], 5)], "id long, lat double, lon double, surplus long")


@pytest.mark.parametrize("more", [-3, 0, 4])
def test_small_groups_come_close_to_the_shortest_plan(spark, more):
    places = made_up_places(spark, more)
    surplus = {r["id"]: r["surplus"] for r in places.collect()}

    def length(group):
        runs = even_out(places, group).collect()
        assert len({(r["giver"], r["taker"]) for r in runs}) == len(runs) and all(r["units"] >= 1 for r in runs)
        for side, sign in (("giver", 1), ("taker", -1)):
            for station, rows in itertools.groupby(sorted(runs, key=lambda r: r[side]), key=lambda r: r[side]):
                assert sum(r["units"] for r in rows) <= sign * surplus[station]
        assert sum(r["units"] for r in runs) == min(sum(max(s, 0) for s in surplus.values()), sum(max(-s, 0) for s in surplus.values()))
        return sum(r["units"] * r["distance_km"] for r in runs)

    assert length(50) <= 1.1 * length(1000)


def test_nothing_to_carry(spark):
    places = made_up_places(spark, 0)
    for none in ("false", "surplus >= 0", "surplus <= 0", "surplus = 0"):
        assert even_out(places.where(none)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_fit_the_stations(spark, request, folder):
    source, moment = request.getfixturevalue(folder), "2026-06-30 00:00:00"
    counts = read_checked(spark, f"{source}/station_counts.parquet", schemas.STATION_COUNTS)
    surplus = {r["id"]: r["surplus"] for r in rebalancing.surplus_bikes(trips(spark, source), counts, moment).collect()}
    runs = rebalancing.rebalancing_plan(spark, source)
    given = dict(runs.groupBy("from_station_id").agg(F.sum("bikes")).collect())
    taken = dict(runs.groupBy("to_station_id").agg(F.sum("bikes")).collect())
    assert given and all(n <= surplus[s] for s, n in given.items()) and all(n <= -surplus[s] for s, n in taken.items())
    assert sum(given.values()) == min(sum(max(s, 0) for s in surplus.values()), sum(max(-s, 0) for s in surplus.values()))
