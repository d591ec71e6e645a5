"""Sources read from any place, layers that other sessions read by name, and incremental loads that match a full build."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from velostar.plans import jobs
from velostar.sources.readers import SchemaMismatch, read_trips
from velostar.sources.store import MART, Warehouse

RUN_TS = "2027-06-01 00:00:00"


@pytest.fixture
def split_trips(sf001, tmp_path):
    """The trips in two files of a folder whose name needs encoding."""
    table = pq.read_table(f"{sf001}/bike_trips.parquet")
    folder = tmp_path / "new trips, 100% é"
    folder.mkdir()
    for i, part in enumerate((table.slice(0, 300), table.slice(300))):
        pq.write_table(part, folder / f"part {i}.parquet")
    return folder, table


def test_every_file_of_any_folder_is_checked(spark, split_trips):
    folder, table = split_trips
    assert read_trips(spark, str(folder)).count() == table.num_rows
    third = folder / "part 2.parquet"
    pq.write_table(table.drop_columns("load_ts").slice(0, 5), third)
    with pytest.raises(SchemaMismatch, match="missing column load_ts"):
        read_trips(spark, str(folder))
    at = table.schema.get_field_index("bike_id")
    pq.write_table(table.slice(0, 5).set_column(at, "bike_id", pa.array(["1"] * 5)), third)
    with pytest.raises(SchemaMismatch, match="type|bike_id"):
        read_trips(spark, str(folder))


def test_checking_files_takes_the_same_jobs_for_more_files(spark, split_trips):
    folder, table = split_trips

    def jobs_of_a_read(group: str) -> int:
        spark.sparkContext.setJobGroup(group, group)
        read_trips(spark, str(folder))
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few = jobs_of_a_read("few files")
    for i in range(12):
        pq.write_table(table.slice(i, 1), folder / f"more {i}.parquet")
    assert jobs_of_a_read("more files") == few


def test_other_sessions_read_the_staging_layer_by_name(spark, sf001, tmp_path):
    core = Warehouse(spark, str(tmp_path / "core"))
    for name in ("bike_trips", "city_weather"):
        path = f"{sf001}/{name}.parquet"
        core.publish(path, spark.read.parquet(path).schema, "CORE", name)
    other = Warehouse(spark, str(tmp_path / "other")).replace(spark.range(3), "STAGE", "not_ours")
    names = ("stg_trips", "stg_weather", "stg_stations", "stg_trips_daily", "stg_trips_daily_weather")
    from_files = {name: getattr(jobs, name)(spark, sf001, RUN_TS, root=str(tmp_path / "files")) for name in names}
    for _ in range(2):  # a rerun adds nothing
        report = jobs.staging_layer_build(spark, run_ts=RUN_TS, root=str(tmp_path / "mart")).collect()
        assert {tuple(r) for r in report} == {(name, df.count(), len(df.columns)) for name, df in from_files.items()}
    later = spark.newSession()
    for name, df in from_files.items():
        assert normalise(later.table(f"stage.{name}").collect()) == normalise(df.collect())
    assert later.table("stage.not_ours").count() == other.count() == 3
    core.publish(path, spark.read.parquet(path).schema, "CORE", "bike_trips")  # the weather, under the trips' name
    with pytest.raises(SchemaMismatch):
        jobs.staging_layer_build(spark)


def made_up_trips(spark, rows):
    """Trips with load time and rider type as given; the rest is the same made-up ride."""
    columns = {f.name: F.lit(None).cast(f.dataType) for f in jobs.schemas.TRIPS.fields}
    columns |= {
        "bike_id": F.col("id"), "trip_date": F.lit("2026-01-05").cast("date"), "start_station_id": F.lit(5).cast("long"),
        "dup_rank": F.lit(1), "is_valid": F.lit(True), "is_duplicate": F.lit(False), "load_ts": F.col("at").cast("timestamp_ntz"), "user_type": F.col("who"),
    }
    return spark.createDataFrame(rows, "id long, at string, who string").select(*(c.alias(name) for name, c in columns.items()))


def test_appended_trips_have_the_keys_of_a_full_build(spark, sf001, tmp_path):
    source, fact = str(tmp_path / "source"), str(tmp_path / "fact")
    (tmp_path / "source").mkdir()
    pq.write_table(pq.read_table(f"{sf001}/city_weather.parquet"), f"{source}/city_weather.parquet")
    loads = [
        [(1, "2026-01-06", "SUBSCRIBER"), (2, "2026-01-06", "Customer")],
        [(3, "2026-01-07", "Subscriber"), (4, "2026-01-07", "member"), (5, None, "CUSTOMER")],
        [(6, "2026-01-08", "customer"), (7, "2026-01-08", "MEMBER"), (8, "2026-01-08", "member")],
    ]
    for n in range(len(loads)):
        made_up_trips(spark, loads[n]).write.mode("append").parquet(f"{source}/bike_trips.parquet")
        appended = jobs.append_fact_trip(spark, source, fact, RUN_TS)
        full = jobs.fact_trip(spark, source, RUN_TS, root=str(tmp_path / f"mart{n}"))
        latest = full.where(F.col("src_load_ts_utc") == F.lit(loads[n][0][1]).cast("timestamp_ntz"))
        assert normalise(appended.collect()) == normalise(latest.collect()) and appended.count() > 1
    assert jobs.append_fact_trip(spark, source, fact, RUN_TS).count() == 0


def test_a_built_dataset_is_stored_in_its_layer(spark, sf001, tmp_path):
    for name in ("dim_weather", "fact_trip_corrected"):
        built = getattr(jobs, name)(spark, sf001, RUN_TS, root=str(tmp_path / "mart"))
        assert normalise(spark.newSession().table(f"{MART}.{name}").select(*built.columns).collect()) == normalise(built.collect())
