-- Weather kinds per hash of id, main and description, latest variant, plus unknown.
WITH run AS (
  SELECT ts, timezone('Pacific/Auckland', timezone('UTC', ts)) AS nz
  FROM (SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS ts
        FROM (SELECT load_ts FROM bike_trips UNION ALL SELECT load_ts FROM city_weather))
), weather_variants AS (
  SELECT weather_id, weather_main, weather_desc, weather_icon, weather_condition,
         max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz
  FROM (SELECT weather_id, weather_main, weather_desc, weather_icon, CASE
           WHEN lower(weather_main) LIKE '%rain%' OR lower(weather_desc) LIKE '%rain%'
                OR lower(weather_desc) LIKE '%drizzle%' THEN 'Rain'
           WHEN lower(weather_main) LIKE '%snow%' OR lower(weather_desc) LIKE '%snow%' THEN 'Snow'
           WHEN lower(weather_main) LIKE '%cloud%' OR lower(weather_desc) LIKE '%cloud%' THEN 'Clouds'
           ELSE 'Clear'
         END AS weather_condition,
               load_ts, timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_nz
        FROM city_weather WHERE dup_rank = 1 AND weather_id IS NOT NULL)
  GROUP BY ALL
), keyed_variants AS (
  SELECT sha256(CAST(weather_id AS VARCHAR) || '|' || coalesce(weather_main, '') || '|' || coalesce(weather_desc, '')) AS weather_sk, *
  FROM weather_variants
), kept_variants AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_sk ORDER BY src_load_ts_utc DESC NULLS FIRST,
              src_load_ts_nz DESC NULLS FIRST, weather_icon DESC NULLS FIRST, weather_condition DESC NULLS FIRST,
              weather_main DESC NULLS FIRST, weather_desc DESC NULLS FIRST) AS rn
    FROM keyed_variants) WHERE rn = 1
), dim_weather AS (
  SELECT sha256('-1') AS weather_sk, CAST(-1 AS BIGINT) AS weather_id, 'Unknown' AS weather_main,
         'Unknown' AS weather_desc, CAST(NULL AS VARCHAR) AS weather_icon, 'Unknown' AS weather_condition,
         CAST(NULL AS TIMESTAMP) AS src_load_ts_utc, CAST(NULL AS TIMESTAMP) AS src_load_ts_nz
  UNION ALL
  SELECT weather_sk, weather_id, weather_main, weather_desc, weather_icon, weather_condition,
         src_load_ts_utc, src_load_ts_nz
  FROM kept_variants
), latest_variant AS (
  SELECT weather_id, weather_sk, weather_main, weather_desc, variants FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY src_load_ts_utc DESC NULLS LAST, weather_sk DESC) AS rn,
           count(*) OVER (PARTITION BY weather_id) AS variants
    FROM dim_weather WHERE weather_id <> -1) WHERE rn = 1
)
SELECT d.*, run.ts AS dim_load_ts_utc, run.nz AS dim_load_ts_nz FROM dim_weather d CROSS JOIN run
