-- First copies of all trips with distance and UTC and Auckland source and build times.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), t AS (
  SELECT *, sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s FROM bike_trips WHERE dup_rank = 1
)
SELECT bike_id, row_num, trip_date, start_time, stop_time, start_station_id, start_station_name, start_lat, start_lng, end_station_id, end_station_name, end_lat, end_lng, user_type, birth_year, gender,
       tripduration_seconds AS tripduration_sec, duration_seconds_calc, 2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END) AS distance_km,
       is_valid, error_reason, file_name, load_ts AS src_load_ts_utc, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS src_load_ts_nz,
       run.ts AS stg_load_ts_utc, run.nz AS stg_load_ts_nz, row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM t CROSS JOIN run
