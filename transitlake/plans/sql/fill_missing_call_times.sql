-- Cleaned calls with a missing time taken from the other time.
SELECT trip_id, coalesce(arrival_time, departure_time) AS arrival_time,
       coalesce(departure_time, arrival_time) AS departure_time, stop_id, stop_sequence, stop_headsign,
       pickup_type, drop_off_type, shape_dist_traveled
FROM clean_stop_times
