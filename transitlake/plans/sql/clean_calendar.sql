-- CLEAN calendar: dates parsed from exactly eight digits, id required,
-- end on or after start, one row per service_id.
SELECT * FROM (
  SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
         CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_STRPTIME(start_date, '%Y%m%d')::DATE END AS start_date,
         CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_STRPTIME(end_date, '%Y%m%d')::DATE END AS end_date
  FROM calendar
)
WHERE service_id IS NOT NULL AND end_date >= start_date
QUALIFY row_number() OVER (
  PARTITION BY service_id
  ORDER BY monday ASC NULLS LAST, tuesday ASC NULLS LAST, wednesday ASC NULLS LAST,
           thursday ASC NULLS LAST, friday ASC NULLS LAST, saturday ASC NULLS LAST,
           sunday ASC NULLS LAST, start_date ASC NULLS LAST, end_date ASC NULLS LAST) = 1
