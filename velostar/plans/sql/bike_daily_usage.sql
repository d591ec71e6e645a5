-- Per bike and trip day: trips, ride seconds, distance and distinct start stations of eligible trips.
WITH t AS (
  SELECT bike_id, trip_date, start_station_id, tripduration_seconds,
         sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
  WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND bike_id IS NOT NULL AND trip_date IS NOT NULL
)
SELECT bike_id, trip_date, count(*) AS trips, CAST(sum(tripduration_seconds) AS BIGINT) AS ride_seconds,
       sum(2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END)) AS total_distance_km,
       count(DISTINCT start_station_id) AS distinct_start_stations
FROM t
GROUP BY bike_id, trip_date
