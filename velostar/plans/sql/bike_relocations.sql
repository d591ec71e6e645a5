-- Rides that start at another station than where the bike's ride before ended.
WITH t AS (
  SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND bike_id IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_time, stop_time, start_station_id NULLS FIRST,
                                                            end_station_id NULLS FIRST) AS place FROM t
)
SELECT a.bike_id, a.end_station_id AS from_station_id, b.start_station_id AS to_station_id,
       a.stop_time AS left_at, b.start_time AS found_at
FROM n a JOIN n b ON b.bike_id = a.bike_id AND b.place = a.place + 1
WHERE a.end_station_id <> b.start_station_id AND b.start_time >= a.stop_time
