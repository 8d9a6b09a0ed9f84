-- Stops with at least one percent of all cleaned calls, with exact counts.
WITH c AS (SELECT stop_id, count(*) AS calls FROM clean_stop_times GROUP BY stop_id)
SELECT stop_id, calls AS estimated_calls FROM c WHERE calls >= 0.01 * (SELECT sum(calls) FROM c)
