"""Station importance against the solution of its equations."""

import numpy as np
import pytest

from velostar.operators.quality import eligible_trips
from velostar.plans import jobs, network


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_importance_solves_its_equations(spark, request, folder):
    trips = jobs.trips(spark, request.getfixturevalue(folder))
    rides = eligible_trips(trips).select("start_station_id", "end_station_id").dropna().collect()
    stations = sorted({s for ride in rides for s in ride})
    place, n = {s: i for i, s in enumerate(stations)}, len(stations)
    moves = np.zeros((n, n))
    for a, b in rides:
        moves[place[b], place[a]] += 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = dict(network.importance(trips).collect())
    assert found.keys() == place.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[s] / expected[i] - 1) < 1e-3 for s, i in place.items())


def test_no_trips_give_no_stations(spark, sf001):
    assert network.importance(jobs.trips(spark, sf001).where("false")).count() == 0
