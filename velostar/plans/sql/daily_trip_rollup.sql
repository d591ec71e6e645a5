-- Per trip day: count, mean duration, mean and total distance of valid, unflagged first copies.
WITH t AS (
  SELECT trip_date, tripduration_seconds,
         sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
), d AS (
  SELECT trip_date, tripduration_seconds, 2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END) AS km FROM t
)
SELECT trip_date,
       CAST(year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date) AS INTEGER) AS date_key,
       count(*) AS trip_count,
       avg(tripduration_seconds) AS avg_duration_sec,
       avg(km) AS avg_distance_km,
       sum(km) AS total_distance_km
FROM d
GROUP BY trip_date
