-- CLEAN calendar_dates: date parsed, service and date required, type 1 or 2, distinct rows.
SELECT DISTINCT * FROM (
  SELECT service_id,
         CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE END AS date,
         CAST(exception_type AS INTEGER) AS exception_type
  FROM calendar_dates
)
WHERE service_id IS NOT NULL AND date IS NOT NULL AND exception_type IN (1, 2)
