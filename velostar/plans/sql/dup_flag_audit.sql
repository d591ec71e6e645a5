-- Per source and content hash with copies: counts, flags and whether the flags fit the distinct rows.
WITH trips AS (SELECT * FROM bike_trips WHERE row_hash IS NOT NULL),
trip_hash AS (
  SELECT row_hash, count(*) AS rows, max(dup_count) AS max_dup_count,
         count(*) FILTER (WHERE dup_rank = 1) AS first_copies,
         count(*) FILTER (WHERE is_duplicate) AS flagged_rows,
         bool_or(dup_rank IS NULL OR dup_count IS NULL OR is_duplicate IS NULL) AS null_flag
  FROM trips GROUP BY row_hash
),
trip_distinct AS (
  SELECT row_hash, count(*) AS n_distinct, count(*) FILTER (WHERE dup_rank = 1) AS n_first,
         min(dup_count) AS min_dc, max(dup_count) AS max_dc
  FROM (SELECT DISTINCT * FROM trips) GROUP BY row_hash
),
weather AS (SELECT * FROM city_weather WHERE row_hash IS NOT NULL),
weather_hash AS (
  SELECT row_hash, count(*) AS rows, max(dup_count) AS max_dup_count,
         count(*) FILTER (WHERE dup_rank = 1) AS first_copies,
         count(*) FILTER (WHERE is_duplicate) AS flagged_rows,
         bool_or(dup_rank IS NULL OR dup_count IS NULL OR is_duplicate IS NULL) AS null_flag
  FROM weather GROUP BY row_hash
),
weather_distinct AS (
  SELECT row_hash, count(*) AS n_distinct, count(*) FILTER (WHERE dup_rank = 1) AS n_first,
         min(dup_count) AS min_dc, max(dup_count) AS max_dc
  FROM (SELECT DISTINCT * FROM weather) GROUP BY row_hash
)
SELECT 'bike_trips' AS source, h.row_hash, h.rows, h.max_dup_count, h.first_copies, h.flagged_rows,
       coalesce(d.n_first = 1 AND d.min_dc = d.n_distinct AND d.max_dc = d.n_distinct AND NOT h.null_flag, false) AS consistent
FROM trip_hash h JOIN trip_distinct d USING (row_hash)
WHERE h.rows > 1 OR h.max_dup_count > 1
UNION ALL
SELECT 'city_weather', h.row_hash, h.rows, h.max_dup_count, h.first_copies, h.flagged_rows,
       coalesce(d.n_first = 1 AND d.min_dc = d.n_distinct AND d.max_dc = d.n_distinct AND NOT h.null_flag, false)
FROM weather_hash h JOIN weather_distinct d USING (row_hash)
WHERE h.rows > 1 OR h.max_dup_count > 1
