-- Per load day: rows loaded, rows at least two days after their trip date, and the largest lag.
SELECT CAST(load_ts AS DATE) AS load_date, count(*) AS rows_loaded,
       count(*) FILTER (WHERE date_diff('day', trip_date, CAST(load_ts AS DATE)) >= 2) AS late_rows,
       CAST(max(date_diff('day', trip_date, CAST(load_ts AS DATE))) AS INTEGER) AS max_lag_days
FROM bike_trips
WHERE load_ts IS NOT NULL
GROUP BY 1
