"""The demand forecast beats the mean of the past and knows nothing of later trips."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostar.operators.quality import eligible_trips
from velostar.plans import forecast, jobs


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_error_is_below_that_of_the_mean(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    found = forecast.daily_demand_forecast(spark, source_dir).orderBy("trip_date").collect()
    counts = dict(eligible_trips(jobs.trips(spark, source_dir)).where("trip_date is not null").groupBy("trip_date").count().collect())
    first, last, end = min(counts), max(counts), date(2025, 12, 31)
    assert [r["trip_date"] for r in found] == [end + timedelta(i) for i in range(1, (last - end).days + 1)]
    assert all(r["actual_trips"] == counts.get(r["trip_date"], 0) and r["predicted_trips"] >= 0 for r in found)
    mean = sum(n for day, n in counts.items() if day <= end) / ((end - first).days + 1)
    error = lambda of: np.sqrt(np.mean([(r["actual_trips"] - of(r)) ** 2 for r in found]))
    assert error(lambda r: r["predicted_trips"]) <= (0.8 if mean >= 4 else 1) * error(lambda r: mean)


def test_later_trips_do_not_change_the_forecast(spark, sf001):
    trips, weather = jobs.trips(spark, sf001), jobs.weather(spark, sf001)
    run = lambda df: dict(forecast.forecast_demand(df, weather, "2025-12-31").select("trip_date", "predicted_trips").collect())
    everything, fewer = run(trips), run(trips.where(~F.col("trip_date").between("2026-01-01", "2026-12-01")))
    assert everything == fewer == run(trips.repartition(7)) and len(everything) > 300
    assert set(run(trips.where("trip_date > '2026-01-01'")).values()) == {0.0}
    assert run(trips.where("false")) == {}
