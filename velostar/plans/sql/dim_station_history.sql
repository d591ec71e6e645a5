-- Periods in which a station kept its most-sighted name and place.
WITH t AS (
  SELECT * FROM bike_trips WHERE dup_rank = 1 AND is_valid AND trip_date IS NOT NULL
), s AS (
  SELECT start_station_id AS id, trip_date AS d, upper(trim(start_station_name, ' ')) AS name, start_lat AS lat, start_lng AS lon FROM t
  UNION ALL
  SELECT end_station_id, trip_date, upper(trim(end_station_name, ' ')), end_lat, end_lng FROM t
), c AS (
  SELECT id, d, name, lat, lon, row_number() OVER (PARTITION BY id, d ORDER BY count(*) DESC, name DESC, lat DESC, lon DESC) AS place
  FROM s WHERE id IS NOT NULL AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY id, d, name, lat, lon
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY d) - row_number() OVER (PARTITION BY id, name, lat, lon ORDER BY d) AS run
  FROM c WHERE place = 1
), p AS (
  SELECT id, name, lat, lon, min(d) AS valid_from FROM r GROUP BY id, name, lat, lon, run
)
SELECT sha256(CAST(id AS VARCHAR)) AS station_sk, id AS station_id, name AS station_name, lat, lon, valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY id ORDER BY valid_from)
