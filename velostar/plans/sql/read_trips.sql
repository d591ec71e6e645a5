-- Every delivered trip row, in source column order.
SELECT bike_id, row_num, trip_date, start_time, stop_time, start_station_id, start_station_name,
       start_lat, start_lng, end_station_id, end_station_name, end_lat, end_lng, user_type,
       birth_year, gender, tripduration_seconds, duration_seconds_calc, is_valid, error_reason,
       file_name, load_ts, row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM bike_trips
