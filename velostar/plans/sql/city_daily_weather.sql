-- Per city and day: valid first-copy observations, each counted once across its language rows.
WITH r AS (
  SELECT * FROM city_weather
  WHERE dup_rank = 1 AND is_valid AND city_id IS NOT NULL AND weather_date IS NOT NULL
), obs AS (
  SELECT city_id, weather_date, time_num, max(temp_k) AS temp_k, min(temp_min_k) AS tmin,
         max(temp_max_k) AS tmax, max(humidity_pct) AS hum, max(wind_speed) AS wind
  FROM r GROUP BY city_id, weather_date, time_num
)
SELECT city_id, weather_date, count(*) AS observations, avg(temp_k) AS avg_temp_k, min(tmin) AS min_temp_k,
       max(tmax) AS max_temp_k, avg(hum) AS avg_humidity_pct, avg(wind) AS avg_wind_speed
FROM obs
GROUP BY city_id, weather_date
