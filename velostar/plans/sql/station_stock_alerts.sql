WITH counted AS (
  SELECT station_id, counted_at, arg_max(bikes_present, count_id) AS bikes_present, arg_max(dock_count, count_id) AS dock_count
  FROM station_counts WHERE bikes_present IS NOT NULL AND dock_count IS NOT NULL
  GROUP BY station_id, counted_at
), spans AS (
  SELECT *, coalesce(lead(counted_at) OVER (PARTITION BY station_id ORDER BY counted_at), TIMESTAMP '9999-01-01') AS until FROM counted
), rides AS (
  SELECT * FROM bike_trips WHERE dup_rank = 1 AND is_valid AND NOT is_duplicate
), moves AS (
  SELECT start_station_id AS station_id, start_time AS moved_at, -1 AS change FROM rides
  UNION ALL
  SELECT end_station_id, stop_time, 1 FROM rides
), changes AS (
  SELECT s.station_id, s.counted_at, s.dock_count, s.bikes_present, m.moved_at, sum(m.change) AS change
  FROM spans s JOIN moves m ON m.station_id = s.station_id AND m.moved_at > s.counted_at AND m.moved_at < s.until
  GROUP BY ALL
  UNION ALL
  SELECT station_id, counted_at, dock_count, bikes_present, counted_at, 0 FROM counted
), stocks AS (
  SELECT station_id, counted_at, dock_count, moved_at,
         bikes_present + sum(change) OVER (PARTITION BY station_id, counted_at ORDER BY moved_at) AS stock
  FROM changes
), alerts AS (
  SELECT *, 'EMPTY' AS alert FROM stocks WHERE stock <= 2
  UNION ALL
  SELECT *, 'FULL' FROM stocks WHERE dock_count - stock <= 2
)
SELECT station_id, counted_at, alert, min(moved_at) AS alert_ts, CAST(arg_min(stock, moved_at) AS BIGINT) AS stock, any_value(dock_count) AS dock_count
FROM alerts GROUP BY station_id, counted_at, alert
