-- Calls of the smallest cleaned trip id, as StopTime records.
SELECT sha256(concat_ws(':', trip_id, stop_id, CAST(stop_sequence AS VARCHAR))) AS id,
       trip_id, arrival_time, departure_time, stop_id, CAST(stop_sequence AS BIGINT) AS stop_sequence,
       stop_headsign, CAST(pickup_type AS BIGINT) AS pickup_type, CAST(drop_off_type AS BIGINT) AS drop_off_type,
       shape_dist_traveled
FROM clean_stop_times WHERE trip_id = (SELECT min(trip_id) FROM clean_trips)
ORDER BY stop_sequence
