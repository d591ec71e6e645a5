-- Start and end stations of valid first copies as one list of sightings.
WITH t AS (SELECT * FROM bike_trips WHERE dup_rank = 1 AND is_valid)
SELECT start_station_id AS station_id, 'start' AS role, start_station_name AS station_name,
       start_lat AS lat, start_lng AS lon, load_ts
FROM t WHERE start_station_id IS NOT NULL
UNION ALL
SELECT end_station_id, 'end', end_station_name, end_lat, end_lng, load_ts
FROM t WHERE end_station_id IS NOT NULL
