-- Per station and day: departures, arrivals, their difference and its running total per station.
WITH t AS (
  SELECT * FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND trip_date IS NOT NULL
), e AS (
  SELECT start_station_id AS station_id, trip_date AS activity_date, 1 AS dep, 0 AS arr
  FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, trip_date, 0, 1 FROM t WHERE end_station_id IS NOT NULL
), daily AS (
  SELECT station_id, activity_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
  FROM e GROUP BY station_id, activity_date
)
SELECT station_id, activity_date, departures, arrivals, arrivals - departures AS net_flow,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY activity_date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net_flow
FROM daily
