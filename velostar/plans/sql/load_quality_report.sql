-- Per source file: delivered, invalid, unknown-validity, first-copy and flagged rows, reasons and load range.
SELECT 'bike_trips' AS source, file_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
       count(*) FILTER (WHERE is_valid IS NULL) AS unknown_validity_rows,
       count(*) FILTER (WHERE dup_rank = 1) AS first_copies,
       count(*) FILTER (WHERE is_duplicate) AS flagged_duplicates,
       count(DISTINCT error_reason) AS error_reasons,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM bike_trips GROUP BY file_name
UNION ALL
SELECT 'city_weather', file_name, count(*),
       count(*) FILTER (WHERE NOT is_valid),
       count(*) FILTER (WHERE is_valid IS NULL),
       count(*) FILTER (WHERE dup_rank = 1),
       count(*) FILTER (WHERE is_duplicate),
       count(DISTINCT error_reason),
       min(load_ts), max(load_ts)
FROM city_weather GROUP BY file_name
