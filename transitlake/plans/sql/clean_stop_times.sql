-- CLEAN stop_times: sequence parsed as an integer, trip/stop/sequence required,
-- each clock text NULL or H:MM:SS / HH:MM:SS, then one row per (trip_id, stop_sequence).
SELECT * FROM (
  SELECT trip_id, arrival_time, departure_time, stop_id,
         CASE WHEN regexp_matches(stop_sequence, '^ *[+-]?[0-9]+(\.[0-9]*)? *$')
              THEN TRY_CAST(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+)', 1) AS INTEGER)
         END AS stop_sequence,
         stop_headsign, pickup_type, drop_off_type, shape_dist_traveled
  FROM stop_times
)
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
  AND (arrival_time IS NULL OR regexp_matches(arrival_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$'))
  AND (departure_time IS NULL OR regexp_matches(departure_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$'))
QUALIFY row_number() OVER (
  PARTITION BY trip_id, stop_sequence
  ORDER BY arrival_time ASC NULLS LAST, departure_time ASC NULLS LAST, stop_id ASC NULLS LAST,
           stop_headsign ASC NULLS LAST, pickup_type ASC NULLS LAST, drop_off_type ASC NULLS LAST,
           shape_dist_traveled ASC NULLS LAST) = 1
