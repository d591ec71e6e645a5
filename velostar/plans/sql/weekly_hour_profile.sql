-- Trips and mean duration per ISO weekday and start hour of valid, unflagged first copies.
SELECT CAST(isodow(start_time) AS INTEGER) AS day_of_week_iso, CAST(hour(start_time) AS INTEGER) AS start_hour,
       count(*) AS trips, avg(tripduration_seconds) AS avg_duration_sec
FROM bike_trips
WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND start_time IS NOT NULL
GROUP BY 1, 2
