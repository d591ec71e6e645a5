-- Per day and upper-cased condition of valid first-copy weather: means, latest id and load times.
WITH valid_weather AS (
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
)
SELECT weather_date, CAST(year(weather_date) * 10000 + month(weather_date) * 100 + day(weather_date) AS INTEGER) AS date_key, cond AS weather_condition, city_id, weather_id, row_count,
       avg_temp_k, avg_humidity_pct, avg_cloud_pct, avg_wind_speed, src_load_ts_utc, src_load_ts_nz
FROM weather_daily
