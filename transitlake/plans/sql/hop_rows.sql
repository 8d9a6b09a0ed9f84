-- Consecutive calls of each trip by sequence, with the hop's running seconds.
SELECT trip_id, from_sequence, from_stop_id, to_stop_id, seconds FROM (
  SELECT trip_id, stop_sequence AS from_sequence, stop_id AS from_stop_id,
         lead(stop_id) OVER w AS to_stop_id, lead(stop_sequence) OVER w AS to_seq,
         lead(coalesce(arr_s, dep_s)) OVER w - coalesce(dep_s, arr_s) AS seconds
  FROM timed_call_rows
  WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
) WHERE to_seq IS NOT NULL
