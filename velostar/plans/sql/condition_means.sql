-- Per weather day and title-case condition: means over all first-copy rows, valid or not.
WITH w AS (
  SELECT weather_date, temp_k, humidity_pct, cloud_pct, wind_speed,
         CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition
  FROM city_weather
  WHERE dup_rank = 1
)
SELECT weather_date, weather_condition, avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
       avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed
FROM w
GROUP BY weather_date, weather_condition
