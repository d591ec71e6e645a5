-- One row per distinct city attribute combination, keyed by the city id hash, plus unknown.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), city_variants AS (
  SELECT city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom,
         max(load_ts) AS src_load_ts_utc, max(timezone('Pacific/Auckland', timezone('UTC', load_ts))) AS src_load_ts_nz
  FROM city_weather WHERE dup_rank = 1 AND city_id IS NOT NULL
  GROUP BY city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom
)
SELECT sha256('-1') AS city_sk, CAST(-1 AS BIGINT) AS city_id, 'Unknown' AS city_name, 'Unknown' AS city_findname,
       'Unknown' AS country, CAST(NULL AS DOUBLE) AS city_lat, CAST(NULL AS DOUBLE) AS city_lon,
       CAST(NULL AS BIGINT) AS city_zoom, run.ts AS src_load_ts_utc, run.nz AS src_load_ts_nz,
       run.ts AS dim_load_ts_utc, run.nz AS dim_load_ts_nz
FROM run
UNION ALL
SELECT sha256(CAST(city_id AS VARCHAR)), city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom,
       src_load_ts_utc, src_load_ts_nz, run.ts, run.nz
FROM city_variants CROSS JOIN run
