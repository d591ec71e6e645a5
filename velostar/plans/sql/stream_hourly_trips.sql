WITH t AS (
  SELECT date_trunc('hour', start_time) AS hour_start, tripduration_seconds,
         coalesce(load_ts > date_trunc('hour', start_time) + INTERVAL 1 HOUR + INTERVAL 7 DAY, true) AS late
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
)
SELECT hour_start, count(*) FILTER (NOT late) AS trips, avg(tripduration_seconds) FILTER (NOT late) AS avg_duration_sec, count(*) FILTER (late) AS late_trips
FROM t GROUP BY hour_start
