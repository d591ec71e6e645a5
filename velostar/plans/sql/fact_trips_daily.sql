-- Each daily trip-and-weather row with every weather key of its id.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), eligible AS (
  SELECT trip_date, tripduration_seconds, sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
), trip_daily AS (
  SELECT trip_date, CAST(year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date) AS INTEGER) AS date_key, count(*) AS trip_count,
         avg(tripduration_seconds) AS avg_duration_sec, avg(2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END)) AS avg_distance_km,
         sum(2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END)) AS total_distance_km
  FROM eligible GROUP BY trip_date
), valid_weather AS (
  SELECT weather_date, city_id, weather_id, temp_k, humidity_pct, cloud_pct, wind_speed, load_ts,
         timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_nz,
         upper(CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END) AS cond
  FROM city_weather
  WHERE dup_rank = 1 AND is_valid
), latest_id AS (
  SELECT weather_date, cond, weather_id,
         row_number() OVER (PARTITION BY weather_date, cond ORDER BY load_ts DESC NULLS LAST, weather_id DESC NULLS LAST) AS rn
  FROM valid_weather
), weather_groups AS (
  SELECT weather_date, cond, max(city_id) AS city_id, count(*) AS row_count,
         avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct, avg(cloud_pct) AS avg_cloud_pct,
         avg(wind_speed) AS avg_wind_speed, max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz
  FROM valid_weather GROUP BY weather_date, cond
), weather_daily AS (
  SELECT g.*, l.weather_id
  FROM weather_groups g
  JOIN latest_id l ON l.weather_date IS NOT DISTINCT FROM g.weather_date AND l.cond = g.cond AND l.rn = 1
), stg_trips_daily AS (
  SELECT t.date_key, t.trip_date, w.cond AS weather_condition, w.city_id, w.weather_id,
         t.trip_count, t.avg_duration_sec, t.avg_distance_km, t.total_distance_km,
         w.avg_temp_k, w.avg_humidity_pct, w.avg_cloud_pct, w.avg_wind_speed,
         w.src_load_ts_utc, w.src_load_ts_nz
  FROM trip_daily t
  LEFT JOIN weather_daily w ON t.date_key = CAST(year(w.weather_date) * 10000 + month(w.weather_date) * 100 + day(w.weather_date) AS INTEGER)
), weather_variants AS (
  SELECT weather_id, weather_main, weather_desc, weather_icon, weather_condition,
         max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz
  FROM (SELECT weather_id, weather_main, weather_desc, weather_icon, CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition,
               load_ts, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_nz
        FROM city_weather WHERE dup_rank = 1 AND weather_id IS NOT NULL)
  GROUP BY ALL
), keyed_variants AS (
  SELECT sha256(CAST(weather_id AS VARCHAR) || '|' || coalesce(weather_main, '') || '|' || coalesce(weather_desc, '')) AS weather_sk, *
  FROM weather_variants
), kept_variants AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_sk ORDER BY src_load_ts_utc DESC NULLS FIRST,
              src_load_ts_nz DESC NULLS FIRST, weather_icon DESC NULLS FIRST, weather_condition DESC NULLS FIRST,
              weather_main DESC NULLS FIRST, weather_desc DESC NULLS FIRST) AS rn
    FROM keyed_variants) WHERE rn = 1
), dim_weather AS (
  SELECT sha256('-1') AS weather_sk, CAST(-1 AS BIGINT) AS weather_id, 'Unknown' AS weather_main,
         'Unknown' AS weather_desc, CAST(NULL AS VARCHAR) AS weather_icon, 'Unknown' AS weather_condition,
         CAST(NULL AS TIMESTAMP) AS src_load_ts_utc, CAST(NULL AS TIMESTAMP) AS src_load_ts_nz
  UNION ALL
  SELECT weather_sk, weather_id, weather_main, weather_desc, weather_icon, weather_condition,
         src_load_ts_utc, src_load_ts_nz
  FROM kept_variants
), latest_variant AS (
  SELECT weather_id, weather_sk, weather_main, weather_desc, variants FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY src_load_ts_utc DESC NULLS LAST, weather_sk DESC) AS rn,
           count(*) OVER (PARTITION BY weather_id) AS variants
    FROM dim_weather WHERE weather_id <> -1) WHERE rn = 1
)
SELECT d.date_key, coalesce(w.weather_sk, sha256('-1')) AS weather_sk, d.trip_date,
       d.trip_count, d.avg_duration_sec, d.avg_distance_km, d.total_distance_km,
       d.avg_temp_k, d.avg_humidity_pct, d.avg_cloud_pct, d.avg_wind_speed,
       d.src_load_ts_utc, d.src_load_ts_nz, run.ts AS fact_load_ts_utc, run.nz AS fact_load_ts_nz
FROM stg_trips_daily d
LEFT JOIN dim_weather w ON d.weather_id = w.weather_id
CROSS JOIN run
