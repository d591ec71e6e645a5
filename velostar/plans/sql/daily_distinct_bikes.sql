-- Per trip day: exact distinct bikes and trips of valid, unflagged first copies.
SELECT trip_date, count(DISTINCT bike_id) AS distinct_bikes, count(*) AS trips
FROM bike_trips
WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND trip_date IS NOT NULL
GROUP BY trip_date
