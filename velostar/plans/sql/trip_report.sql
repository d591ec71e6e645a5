WITH names AS (
  SELECT station_id, list(station_name ORDER BY load_ts DESC NULLS LAST, station_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST)[1] AS station_name
  FROM (SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lon, load_ts FROM bike_trips WHERE dup_rank = 1 AND is_valid
        UNION ALL
        SELECT end_station_id, end_station_name, end_lat, end_lng, load_ts FROM bike_trips WHERE dup_rank = 1 AND is_valid)
  WHERE station_id IS NOT NULL GROUP BY station_id
), labelled AS (
  SELECT weather_date, temp_k,
         CASE WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%' OR lower(weather_desc) LIKE '%drizzle%' THEN 'RAIN'
              WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'SNOW'
              WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'CLOUDS'
              ELSE 'CLEAR' END AS condition
  FROM city_weather WHERE dup_rank = 1 AND is_valid
), day_conditions AS (
  SELECT weather_date, condition, row_number() OVER (PARTITION BY weather_date ORDER BY count(*) DESC, condition) AS place FROM labelled GROUP BY weather_date, condition
), day_means AS (
  SELECT weather_date, avg(temp_k) AS avg_temp_k FROM labelled GROUP BY weather_date
), t AS (
  SELECT *, sqrt(pow(sin(radians((start_lat - end_lat) / 2)), 2)
              + cos(radians(end_lat)) * cos(radians(start_lat)) * pow(sin(radians((start_lng - end_lng) / 2)), 2)) AS s,
         trip_date BETWEEN DATE '1990-01-01' AND DATE '2026-12-31' AS known
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
)
SELECT t.trip_date, CASE WHEN known THEN isodow(t.trip_date) > 5 END AS is_weekend,
       CASE WHEN known THEN CAST(year(t.trip_date) + (month(t.trip_date) >= 4)::INT AS INTEGER) END AS fiscal_year,
       CASE WHEN known THEN CAST((quarter(t.trip_date) + 2) % 4 + 1 AS INTEGER) END AS fiscal_quarter,
       t.start_time, t.stop_time,
       CASE WHEN a.station_id IS NULL THEN 'UNKNOWN' ELSE a.station_name END AS start_station_name,
       CASE WHEN b.station_id IS NULL THEN 'UNKNOWN' ELSE b.station_name END AS end_station_name,
       upper(coalesce(nullif(trim(t.user_type, ' '), ''), 'UNKNOWN')) AS user_type,
       c.condition AS weather_condition, m.avg_temp_k, t.tripduration_seconds AS tripduration_sec,
       2 * 6371 * asin(CASE WHEN t.s > 1 THEN 1.0 ELSE t.s END) AS distance_km
FROM t
LEFT JOIN names a ON t.start_station_id = a.station_id
LEFT JOIN names b ON t.end_station_id = b.station_id
LEFT JOIN day_conditions c ON t.trip_date = c.weather_date AND c.place = 1
LEFT JOIN day_means m ON t.trip_date = m.weather_date
