-- Calendar and April-fiscal attributes of each distinct trip date.
SELECT trip_date,
       CAST(year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date) AS INTEGER) AS date_key,
       CAST(isodow(trip_date) AS INTEGER) AS day_of_week_iso,
       isodow(trip_date) IN (6, 7) AS is_weekend,
       CAST(weekofyear(trip_date) AS INTEGER) AS week_of_year,
       CAST(CASE WHEN month(trip_date) >= 4 THEN year(trip_date) + 1 ELSE year(trip_date) END AS INTEGER) AS fiscal_year,
       CAST(ceil((((month(trip_date) - 4 + 12) % 12) + 1) / 3.0) AS INTEGER) AS fiscal_quarter,
       trip_date BETWEEN DATE '1990-01-01' AND DATE '2026-12-31' AS in_calendar
FROM (SELECT DISTINCT trip_date FROM bike_trips WHERE trip_date IS NOT NULL)
