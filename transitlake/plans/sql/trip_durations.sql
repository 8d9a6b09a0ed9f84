-- Per trip: calls, first and last clock time and running time.
SELECT trip_id, calls, start_seconds, end_seconds, end_seconds - start_seconds AS duration_seconds FROM (
  SELECT trip_id, count(*) AS calls,
         arg_min(coalesce(dep_s, arr_s), stop_sequence) FILTER (WHERE coalesce(dep_s, arr_s) IS NOT NULL) AS start_seconds,
         arg_max(coalesce(arr_s, dep_s), stop_sequence) FILTER (WHERE coalesce(arr_s, dep_s) IS NOT NULL) AS end_seconds
  FROM timed_call_rows GROUP BY trip_id)
