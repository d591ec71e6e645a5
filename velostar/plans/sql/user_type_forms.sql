-- Each raw rider type with its dimension form, fact lookup form and whether the lookup can match.
WITH raw AS (
  SELECT user_type, count(*) AS row_count, bool_or(dup_rank = 1) AS seen_first
  FROM bike_trips
  GROUP BY user_type
), forms AS (
  SELECT user_type AS raw_user_type,
         coalesce(nullif(trim(user_type, ' '), ''), 'UNKNOWN') AS dim_form,
         upper(coalesce(user_type, 'UNKNOWN')) AS fact_form,
         row_count, seen_first
  FROM raw
), held AS (
  SELECT DISTINCT dim_form FROM forms WHERE seen_first
)
SELECT raw_user_type, dim_form, fact_form, row_count,
       fact_form IN (SELECT dim_form FROM held) AS forms_match
FROM forms
