-- Cleaned calls per stop and clock hour (departure, else arrival).
SELECT stop_id, CAST(floor(coalesce(dep_s, arr_s) / 3600) AS INTEGER) AS hour, count(*) AS calls
FROM timed_call_rows WHERE coalesce(dep_s, arr_s) IS NOT NULL GROUP BY 1, 2
