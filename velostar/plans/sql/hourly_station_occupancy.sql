-- Per station and clock hour: departures, arrivals, their difference and its total since midnight.
WITH t AS (
  SELECT * FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
), e AS (
  SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT end_station_id, date_trunc('hour', stop_time), 0, 1 FROM t
), h AS (
  SELECT station_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
  FROM e WHERE station_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL
)
SELECT *, arrivals - departures AS bikes_change,
       (SELECT CAST(sum(b.arrivals - b.departures) AS BIGINT) FROM h b
        WHERE b.station_id = h.station_id AND CAST(b.hour_start AS DATE) = CAST(h.hour_start AS DATE)
          AND b.hour_start <= h.hour_start) AS change_since_midnight
FROM h
