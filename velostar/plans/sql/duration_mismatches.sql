-- First copies whose reported duration differs from the recomputed one or from the start-stop span.
WITH r AS (
  SELECT file_name, row_num, trip_date, tripduration_seconds, duration_seconds_calc,
         CAST(trunc((epoch_us(stop_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS span_seconds
  FROM bike_trips
  WHERE dup_rank = 1
)
SELECT file_name, row_num, trip_date, tripduration_seconds, duration_seconds_calc, span_seconds,
       tripduration_seconds - duration_seconds_calc AS difference_seconds
FROM r
WHERE coalesce(tripduration_seconds <> duration_seconds_calc, false)
   OR coalesce(tripduration_seconds <> span_seconds, false)
