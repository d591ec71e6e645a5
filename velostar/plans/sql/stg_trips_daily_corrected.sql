-- One row per trip day with the day's weather summarised once (dominant condition).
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
), per_cond AS (
  SELECT weather_date, cond, count(*) AS n FROM valid_weather GROUP BY weather_date, cond
), dominant AS (
  SELECT weather_date, cond, row_number() OVER (PARTITION BY weather_date ORDER BY n DESC, cond ASC) AS rn
  FROM per_cond
), day_means AS (
  SELECT weather_date, max(city_id) AS city_id,
         avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct, avg(cloud_pct) AS avg_cloud_pct,
         avg(wind_speed) AS avg_wind_speed, max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz
  FROM valid_weather GROUP BY weather_date
), weather_daily AS (
  SELECT m.*, d.cond, l.weather_id
  FROM day_means m
  JOIN dominant d ON d.weather_date IS NOT DISTINCT FROM m.weather_date AND d.rn = 1
  JOIN latest_id l ON l.weather_date IS NOT DISTINCT FROM d.weather_date AND l.cond = d.cond AND l.rn = 1
), stg_trips_daily AS (
  SELECT t.date_key, t.trip_date, w.cond AS weather_condition, w.city_id, w.weather_id,
         t.trip_count, t.avg_duration_sec, t.avg_distance_km, t.total_distance_km,
         w.avg_temp_k, w.avg_humidity_pct, w.avg_cloud_pct, w.avg_wind_speed,
         w.src_load_ts_utc, w.src_load_ts_nz
  FROM trip_daily t
  LEFT JOIN weather_daily w ON t.date_key = CAST(year(w.weather_date) * 10000 + month(w.weather_date) * 100 + day(w.weather_date) AS INTEGER)
)
SELECT d.*, run.ts AS stg_load_ts_utc, run.nz AS stg_load_ts_nz
FROM stg_trips_daily d CROSS JOIN run
