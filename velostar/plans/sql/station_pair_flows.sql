-- Per ordered station pair: trips, mean duration and mean distance.
WITH t AS (
  SELECT start_station_id, end_station_id, tripduration_seconds,
         sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)
SELECT start_station_id, end_station_id, count(*) AS trips, avg(tripduration_seconds) AS avg_duration_sec,
       avg(2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END)) AS avg_distance_km
FROM t
GROUP BY start_station_id, end_station_id
