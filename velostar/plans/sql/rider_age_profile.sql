-- Trips, mean duration and mean distance per rider age band and gender. Age is the trip year
-- minus the birth year; ages 10 to 99 form ten-year bands, anything else (or NULL) is 'unknown'.
WITH t AS (
  SELECT gender, tripduration_seconds,
         year(trip_date) - birth_year AS age,
         sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
), banded AS (
  SELECT CASE WHEN age BETWEEN 10 AND 99
              THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                   || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR)
              ELSE 'unknown' END AS age_band,
         gender, tripduration_seconds, s
  FROM t
)
SELECT age_band, gender, count(*) AS trips, avg(tripduration_seconds) AS avg_duration_sec,
       avg(2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END)) AS avg_distance_km
FROM banded
GROUP BY age_band, gender
