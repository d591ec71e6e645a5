-- Haversine distance in km (earth radius 6371) of every delivered trip row.
WITH h AS (
  SELECT file_name, row_num, dup_rank, start_station_id, end_station_id,
         sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s
  FROM bike_trips
)
SELECT file_name, row_num, dup_rank, start_station_id, end_station_id,
       2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END) AS distance_km
FROM h
