-- The 20 stops with most calls, ranked, with their cleaned names.
WITH c AS (SELECT stop_id, count(*) AS calls FROM clean_stop_times GROUP BY stop_id),
t AS (SELECT * FROM c ORDER BY calls DESC, stop_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.calls DESC, t.stop_id) AS INTEGER) AS rank, t.stop_id, s.stop_name, t.calls
FROM t LEFT JOIN clean_stops s ON s.stop_id = t.stop_id
