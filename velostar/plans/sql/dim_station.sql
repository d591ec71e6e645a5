-- Station dimension: hashed id, latest attributes, plus the unknown member.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), sightings AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat,
         start_lng AS lon, load_ts
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, load_ts
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND end_station_id IS NOT NULL
), ranked_sightings AS (
  SELECT *,
         row_number() OVER (PARTITION BY station_id ORDER BY load_ts DESC NULLS LAST, station_name DESC NULLS LAST,
                                                        lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn,
         max(load_ts) OVER (PARTITION BY station_id) AS latest
  FROM sightings
), stations AS (
  SELECT station_id, station_name, lat, lon, latest AS src_load_ts_utc,
         timezone('Pacific/Auckland', timezone('UTC', latest)) AS src_load_ts_nz
  FROM ranked_sightings WHERE rn = 1
), dim_station AS (
  SELECT sha256('UNKNOWN') AS station_sk, CAST(-1 AS BIGINT) AS station_id, 'UNKNOWN' AS station_name,
         CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon,
         CAST(NULL AS TIMESTAMP) AS src_load_ts_utc, CAST(NULL AS TIMESTAMP) AS src_load_ts_nz
  UNION ALL
  SELECT sha256(CAST(station_id AS VARCHAR)), station_id, station_name, lat, lon, src_load_ts_utc, src_load_ts_nz
  FROM stations
)
SELECT d.*, run.ts AS dim_load_ts_utc, run.nz AS dim_load_ts_nz FROM dim_station d CROSS JOIN run
