-- Trips of each vehicle block in start order with layovers.
SELECT t.block_id, t.trip_id, CAST(row_number() OVER w AS INTEGER) AS position, d.start_seconds, d.end_seconds,
       d.start_seconds - lag(d.end_seconds) OVER w AS layover_seconds
FROM clean_trips t LEFT JOIN trip_durations d ON d.trip_id = t.trip_id
WHERE t.block_id IS NOT NULL
WINDOW w AS (PARTITION BY t.block_id ORDER BY d.start_seconds NULLS LAST, t.trip_id)
