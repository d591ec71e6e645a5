-- One row per calendar day and condition with the day's trip measures.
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
), condition_means AS (
  SELECT weather_date, weather_condition, avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
         avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed
  FROM (SELECT weather_date, temp_k, humidity_pct, cloud_pct, wind_speed, CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition
        FROM city_weather WHERE dup_rank = 1)
  GROUP BY weather_date, weather_condition
)
SELECT sha256(strftime(t.trip_date, '%Y-%m-%d') || '|' || w.weather_condition) AS date_weather_sk,
       CAST(year(t.trip_date) * 10000 + month(t.trip_date) * 100 + day(t.trip_date) AS INTEGER) AS date_key, t.trip_date, w.weather_condition,
       t.trip_count, t.avg_duration_sec, t.total_distance_km, t.avg_distance_km,
       w.avg_temp_k, w.avg_humidity_pct, w.avg_cloud_pct, w.avg_wind_speed,
       run.ts AS stg_load_ts_utc, run.nz AS stg_load_ts_nz
FROM trip_daily t
JOIN condition_means w ON w.weather_date = t.trip_date
CROSS JOIN run
WHERE t.trip_date BETWEEN DATE '1990-01-01' AND DATE '2026-12-31'
