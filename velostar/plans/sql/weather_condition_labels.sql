-- Distinct (main, description) pairs with their four-way label and row count.
SELECT weather_main, weather_desc,
       CASE
         WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
              OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
         WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
         WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
         ELSE 'Clear'
       END AS weather_condition,
       count(*) AS row_count
FROM city_weather
GROUP BY weather_main, weather_desc
