-- The ten stations with most departures, ties to the smaller id.
SELECT rank, station_id, departures FROM (
  SELECT CAST(row_number() OVER (ORDER BY departures DESC, station_id) AS INTEGER) AS rank, station_id, departures
  FROM (
    SELECT start_station_id AS station_id, count(*) AS departures
    FROM bike_trips
    WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate AND start_station_id IS NOT NULL
    GROUP BY start_station_id
  )
) WHERE rank <= 10
