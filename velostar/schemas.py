"""Declared schemas of the two cleansed sources and of the stored targets.

Timestamps are wall-clock values meaning UTC and are typed ``timestamp_ntz``
so that no value moves with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SHARED_TAIL = (
    "is_valid boolean, error_reason string, file_name string, load_ts timestamp_ntz, "
    "row_hash string, dup_count int, is_duplicate boolean, dup_rank int, raw_record string"
)

TRIPS = _schema(
    "bike_id bigint, row_num bigint, trip_date date, start_time timestamp_ntz, "
    "stop_time timestamp_ntz, start_station_id bigint, start_station_name string, "
    "start_lat double, start_lng double, end_station_id bigint, end_station_name string, "
    "end_lat double, end_lng double, user_type string, birth_year int, gender int, "
    "tripduration_seconds bigint, duration_seconds_calc bigint, " + SHARED_TAIL
)

WEATHER = _schema(
    "city_id bigint, weather_id bigint, weather_date date, time_num bigint, "
    "city_name string, city_findname string, country string, city_lat double, "
    "city_lon double, city_zoom bigint, weather_main string, weather_desc string, "
    "weather_icon string, temp_k double, temp_min_k double, temp_max_k double, "
    "humidity_pct double, pressure_hpa double, cloud_pct double, wind_speed double, "
    "wind_deg double, lang_index int, lang_abbr string, lang_link string, "
    "lang_value string, " + SHARED_TAIL
)

CALENDAR_TARGET = _schema("date_day date, date_key int, dw_load_ts timestamp_ntz")

STATION_DIM = _schema(
    "station_sk string, station_id bigint, station_name string, lat double, lon double, "
    "src_load_ts_utc timestamp_ntz, src_load_ts_nz timestamp_ntz, "
    "dim_load_ts_utc timestamp_ntz, dim_load_ts_nz timestamp_ntz"
)

STATION_COUNTS = _schema("count_id bigint, station_id bigint, counted_at timestamp_ntz, bikes_present int, dock_count int")
