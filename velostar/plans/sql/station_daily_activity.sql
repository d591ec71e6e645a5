-- Per station and day: departures, arrivals and round trips of valid, unflagged first copies.
WITH t AS (
  SELECT * FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND trip_date IS NOT NULL
), e AS (
  SELECT start_station_id AS station_id, trip_date AS activity_date, 1 AS dep, 0 AS arr,
         CASE WHEN start_station_id = end_station_id THEN 1 ELSE 0 END AS rnd
  FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, trip_date, 0, 1, 0 FROM t WHERE end_station_id IS NOT NULL
)
SELECT station_id, activity_date, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(rnd) AS BIGINT) AS round_trips
FROM e
GROUP BY station_id, activity_date
