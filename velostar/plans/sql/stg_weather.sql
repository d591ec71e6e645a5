-- First copies of all weather rows with their condition and UTC and Auckland times.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
)
SELECT city_id, weather_id, weather_date, time_num, city_name, city_findname, country, city_lat, city_lon, city_zoom,
       weather_main, weather_desc, weather_icon,
       CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition,
       temp_k, temp_min_k, temp_max_k, humidity_pct, pressure_hpa, cloud_pct, wind_speed, wind_deg,
       lang_index, lang_abbr, lang_link, lang_value, is_valid, error_reason, file_name,
       load_ts AS src_load_ts_utc, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS src_load_ts_nz,
       run.ts AS stg_load_ts_utc, run.nz AS stg_load_ts_nz, row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM city_weather CROSS JOIN run
WHERE dup_rank = 1
