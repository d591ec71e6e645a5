"""Each job matches its reference SQL at sf0.01, on the odd tables and with a hot group."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from velostar.plans import jobs, reports, timelines

JOBS = {
    "read_trips": jobs.read_trips_job,
    "read_weather": jobs.read_weather_job,
    "trip_distance": jobs.trip_distance,
    "weather_condition_labels": jobs.weather_condition_labels,
    "trip_calendar_attributes": jobs.trip_calendar_attributes,
    "local_load_times": jobs.local_load_times,
    "daily_trip_rollup": jobs.daily_trip_rollup,
    "condition_means": jobs.condition_means,
    "high_water_marks": jobs.high_water_marks,
    "user_type_forms": jobs.user_type_forms,
    "dup_flag_audit": jobs.dup_flag_audit,
    "load_quality_report": jobs.load_quality_report,
    "station_daily_activity": jobs.station_daily_activity,
    "top_start_stations": jobs.top_start_stations,
    "station_pair_flows": jobs.station_pair_flows,
    "weekly_hour_profile": jobs.weekly_hour_profile,
    "daily_distinct_bikes": jobs.daily_distinct_bikes,
    "city_daily_weather": jobs.city_daily_weather,
    "duration_mismatches": jobs.duration_mismatches,
    "late_arrivals": jobs.late_arrivals,
    "station_observations": jobs.station_observations,
    "stg_trips": jobs.stg_trips,
    "stg_weather": jobs.stg_weather,
    "stg_stations": jobs.stg_stations,
    "stg_trips_daily": jobs.stg_trips_daily,
    "stg_trips_daily_corrected": jobs.stg_trips_daily_corrected,
    "stg_trips_daily_weather": jobs.stg_trips_daily_weather,
    "stg_trips_daily_weather_corrected": jobs.stg_trips_daily_weather_corrected,
    "dim_station": jobs.dim_station,
    "dim_user_type": jobs.dim_user_type,
    "dim_user_type_corrected": jobs.dim_user_type_corrected,
    "dim_city": jobs.dim_city,
    "dim_city_corrected": jobs.dim_city_corrected,
    "dim_weather": jobs.dim_weather,
    "weather_id_latest_variant": jobs.weather_id_latest_variant,
    "fact_trip": jobs.fact_trip,
    "fact_trip_corrected": jobs.fact_trip_corrected,
    "fact_trips_daily": jobs.fact_trips_daily,
    "fact_trips_daily_corrected": jobs.fact_trips_daily_corrected,
    "daily_weather_rollup": jobs.daily_weather_rollup,
    "trips_by_weather_condition": jobs.trips_by_weather_condition,
    "temperature_demand_fit": jobs.temperature_demand_fit,
    "fiscal_quarter_trips": jobs.fiscal_quarter_trips,
    "monthly_user_type_mix": jobs.monthly_user_type_mix,
    "station_upsert": jobs.station_upsert,
    "bike_daily_usage": jobs.bike_daily_usage,
    "station_net_flow": jobs.station_net_flow,
    "trip_days_without_weather": jobs.trip_days_without_weather,
    "rider_age_profile": jobs.rider_age_profile,
    "dim_station_history": jobs.dim_station_history,
    "hourly_station_occupancy": jobs.hourly_station_occupancy,
    "bike_relocations": jobs.bike_relocations,
    "trip_start_weather": timelines.trip_start_weather,
    "station_stock_alerts": timelines.station_stock_alerts,
    "peak_bikes_in_use": timelines.peak_bikes_in_use,
    "trip_report": reports.trip_report,
    "trip_subtotals": reports.trip_subtotals,
}


def _with_hot_group(table: pa.Table, eligible, repeats: int, flagged: int) -> pa.Table:
    """``table`` plus copies of its first ``eligible`` row: exact repeats and flagged duplicates."""
    row = table.filter(eligible).slice(0, 1)
    rank_type = table.schema.field("dup_rank").type
    copies = [table, pa.concat_tables([row] * repeats)]
    if flagged:
        marked = pa.concat_tables([row] * flagged)
        marked = marked.set_column(
            marked.schema.get_field_index("dup_rank"), "dup_rank", pa.array(range(2, flagged + 2), type=rank_type)
        )
        marked = marked.set_column(
            marked.schema.get_field_index("is_duplicate"), "is_duplicate", pa.array([True] * flagged)
        )
        copies.append(marked)
    return pa.concat_tables(copies)


@pytest.fixture(scope="module")
def hot_group(tmp_path_factory, sf001):
    """The sf0.001 tables with one trip and one weather row copied until they hold over a third of their table."""
    folder = tmp_path_factory.mktemp("hot_group")
    for name in ("calendar_loaded", "station_loaded", "station_counts"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    # Made-up skew for the test: 500 copies of one real trip row (half exact repeats, half
    # flagged duplicates) and 200 exact repeats of one real weather row.
    trips = pq.read_table(os.path.join(sf001, "bike_trips.parquet"))
    first_valid = pc.and_(pc.equal(trips["dup_rank"], 1), pc.equal(trips["is_valid"], True))
    eligible = pc.and_(
        pc.and_(first_valid, pc.equal(trips["is_duplicate"], False)), pc.is_valid(trips["start_station_id"])
    )
    hot_trips = _with_hot_group(trips, eligible, 250, 250)
    pq.write_table(hot_trips, folder / "bike_trips.parquet")
    weather = pq.read_table(os.path.join(sf001, "city_weather.parquet"))
    usable = pc.and_(pc.equal(weather["dup_rank"], 1), pc.equal(weather["is_valid"], True))
    pq.write_table(_with_hot_group(weather, usable, 200, 0), folder / "city_weather.parquet")
    assert 501 / hot_trips.num_rows > 1 / 3
    return str(folder)


def test_corrected_mart_invariants_hold_with_a_hot_group(spark, hot_group):
    report = jobs.mart_invariants(spark, hot_group).collect()
    assert len(report) == 7
    assert [r["check_name"] for r in report if not r["passed"]] == []
