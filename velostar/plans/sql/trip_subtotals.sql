SELECT grouping(month) = 0 AS by_month, grouping(user_type) = 0 AS by_user_type, grouping(start_station_id) = 0 AS by_station,
       month, user_type, start_station_id, count(*) AS trips, count(DISTINCT bike_id) AS bikes, avg(tripduration_seconds) AS avg_duration_sec
FROM (SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, upper(coalesce(nullif(trim(user_type, ' '), ''), 'UNKNOWN')) AS user_type,
             start_station_id, bike_id, tripduration_seconds
      FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate)
GROUP BY CUBE (month, user_type, start_station_id) HAVING count(*) > 0
