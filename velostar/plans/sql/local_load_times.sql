-- Distinct source load times (UTC wall time) with their Pacific/Auckland wall time.
SELECT 'bike_trips' AS source, load_ts AS load_ts_utc,
       timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_ts_nz
FROM (SELECT DISTINCT load_ts FROM bike_trips WHERE load_ts IS NOT NULL)
UNION ALL
SELECT 'city_weather', load_ts, timezone('Pacific/Auckland', timezone('UTC', load_ts))
FROM (SELECT DISTINCT load_ts FROM city_weather WHERE load_ts IS NOT NULL)
