-- Rider types trimmed, case kept, one hashed row each.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), user_types AS (
  SELECT sha256(user_type) AS user_type_sk, user_type FROM (SELECT DISTINCT coalesce(nullif(trim(user_type, ' '), ''), 'UNKNOWN') AS user_type FROM bike_trips WHERE dup_rank = 1)
)
SELECT u.*, run.ts AS dim_load_ts_utc, run.nz AS dim_load_ts_nz FROM user_types u CROSS JOIN run
