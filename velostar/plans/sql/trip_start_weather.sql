WITH labelled AS (
  SELECT city_id, time_num, temp_k,
         CASE WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%' OR lower(weather_desc) LIKE '%drizzle%' THEN 1
              WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 2
              WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 3
              ELSE 4 END AS label
  FROM city_weather
  WHERE dup_rank = 1 AND is_valid AND city_id IS NOT NULL AND time_num IS NOT NULL
), observed AS (
  SELECT time_num, city_id, min(label) AS label, max(temp_k) AS temp_k,
         row_number() OVER (PARTITION BY time_num ORDER BY city_id) AS place
  FROM labelled GROUP BY time_num, city_id
), timeline AS (
  SELECT TIMESTAMP '1970-01-01' + to_seconds(time_num) AS observed_at, city_id,
         ['Rain', 'Snow', 'Clouds', 'Clear'][label] AS weather_condition, temp_k
  FROM observed WHERE place = 1
)
SELECT t.bike_id, t.start_time, t.start_station_id, w.observed_at, w.city_id, w.weather_condition, w.temp_k
FROM (SELECT * FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate) t
ASOF LEFT JOIN timeline w ON t.start_time >= w.observed_at
