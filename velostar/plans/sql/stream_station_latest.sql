-- Latest name and coordinates per station of valid first copies, by load time.
WITH sightings AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat,
         start_lng AS lon, load_ts
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, load_ts
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND end_station_id IS NOT NULL
), ranked_sightings AS (
  SELECT *,
         row_number() OVER (PARTITION BY station_id ORDER BY load_ts DESC NULLS LAST, station_name DESC NULLS LAST,
                                                        lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn,
         max(load_ts) OVER (PARTITION BY station_id) AS latest
  FROM sightings
), stations AS (
  SELECT station_id, station_name, lat, lon, latest AS src_load_ts_utc,
         timezone('Pacific/Auckland', timezone('UTC', latest)) AS src_load_ts_nz
  FROM ranked_sightings WHERE rn = 1
)
SELECT station_id, station_name, lat, lon, src_load_ts_utc FROM stations
