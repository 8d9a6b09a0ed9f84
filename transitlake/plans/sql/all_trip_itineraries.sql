-- Stops visited by every trip, in trip and sequence order.
SELECT c.trip_id, CAST(c.stop_sequence AS BIGINT) AS stop_sequence, sha256(s.stop_id) AS id, s.stop_id,
       s.stop_name, s.stop_lat, s.stop_lon, s.stop_code, CAST(s.location_type AS BIGINT) AS location_type
FROM clean_stop_times c JOIN clean_stops s ON c.stop_id = s.stop_id
ORDER BY c.trip_id, c.stop_sequence
