-- Calls whose times run backwards within the call or against the previous call.
SELECT trip_id, stop_sequence, 'dwell' AS kind, dep_s - arr_s AS seconds FROM timed_call_rows WHERE dep_s < arr_s
UNION ALL
SELECT trip_id, stop_sequence, 'backwards' AS kind, d AS seconds FROM (
  SELECT trip_id, stop_sequence,
         coalesce(arr_s, dep_s) - lag(coalesce(dep_s, arr_s)) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS d
  FROM timed_call_rows) WHERE d < 0
