-- Greatest load mark of each source and target; 1900-01-01 when there is none.
SELECT 'bike_trips' AS source, coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark FROM bike_trips
UNION ALL
SELECT 'city_weather', coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') FROM city_weather
UNION ALL
SELECT 'calendar_loaded', coalesce(CAST(max(date_day) AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00') FROM calendar_loaded
UNION ALL
SELECT 'station_loaded', coalesce(max(src_load_ts_utc), TIMESTAMP '1900-01-01 00:00:00') FROM station_loaded
