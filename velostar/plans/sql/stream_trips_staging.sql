-- First-copy trips with distance and Auckland load time, as staged by the stream.
WITH t AS (SELECT *, sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat))
                * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s FROM bike_trips WHERE dup_rank = 1)
SELECT bike_id, row_num, file_name, trip_date, start_station_id, end_station_id, tripduration_seconds AS tripduration_sec,
       2 * 6371 * asin(CASE WHEN s > 1 THEN 1.0 ELSE s END) AS distance_km, is_valid, load_ts AS src_load_ts_utc, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS src_load_ts_nz, dup_rank
FROM t
