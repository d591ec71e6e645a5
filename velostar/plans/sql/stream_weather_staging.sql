-- First-copy weather rows with condition and Auckland load time, as staged by the stream.
SELECT city_id, weather_id, weather_date, time_num, lang_index, weather_main, weather_desc,
       CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition,
       temp_k, humidity_pct, cloud_pct, wind_speed, is_valid,
       load_ts AS src_load_ts_utc, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS src_load_ts_nz
FROM city_weather WHERE dup_rank = 1
