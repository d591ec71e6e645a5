-- Per month: eligible trip days, those with no valid first-copy weather row, and the trips on them.
WITH days AS (
  SELECT trip_date, count(*) AS trips
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND trip_date IS NOT NULL
  GROUP BY trip_date
), covered AS (
  SELECT DISTINCT weather_date
  FROM city_weather
  WHERE dup_rank = 1 AND is_valid AND weather_date IS NOT NULL
)
SELECT CAST(date_trunc('month', d.trip_date) AS DATE) AS month_start,
       count(*) AS trip_days,
       CAST(sum(CASE WHEN c.weather_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS days_without_weather,
       CAST(sum(d.trips) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN c.weather_date IS NULL THEN d.trips ELSE 0 END) AS BIGINT) AS trips_without_weather
FROM days d
LEFT JOIN covered c ON d.trip_date = c.weather_date
GROUP BY 1
