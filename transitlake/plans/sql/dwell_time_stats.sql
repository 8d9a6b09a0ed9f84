-- Dwell (departure minus arrival) per stop over calls with both times.
SELECT stop_id, count(*) AS timed_calls, avg(dep_s - arr_s) AS avg_dwell_seconds,
       max(dep_s - arr_s) AS max_dwell_seconds, count(*) FILTER (WHERE dep_s - arr_s < 0) AS negative_dwells
FROM timed_call_rows WHERE arr_s IS NOT NULL AND dep_s IS NOT NULL GROUP BY stop_id
