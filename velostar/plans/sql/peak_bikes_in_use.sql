WITH rides AS (
  SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id
  FROM bike_trips WHERE dup_rank = 1 AND is_valid AND start_time < stop_time
), changes AS (
  SELECT moment, sum(change) AS change
  FROM (SELECT start_time AS moment, 1 AS change FROM rides UNION ALL SELECT stop_time, -1 FROM rides)
  GROUP BY moment
), running AS (
  SELECT moment, sum(change) OVER (ORDER BY moment) AS under_way FROM changes
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(start_time AS DATE)) FROM rides), (SELECT max(CAST(stop_time AS DATE)) FROM rides), INTERVAL 1 DAY)) AS DATE) AS use_date
), candidates AS (
  SELECT CAST(moment AS DATE) AS use_date, moment, under_way FROM running
  UNION ALL
  SELECT d.use_date, CAST(d.use_date AS TIMESTAMP), r.under_way FROM days d ASOF JOIN running r ON CAST(d.use_date AS TIMESTAMP) >= r.moment
)
SELECT use_date, CAST(max(under_way) AS BIGINT) AS peak_bikes, arg_min(moment, (-under_way, moment)) AS peak_from
FROM candidates GROUP BY use_date HAVING max(under_way) > 0
