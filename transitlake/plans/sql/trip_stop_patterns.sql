-- Distinct stop sequences per route with their trip counts.
WITH p AS (
  SELECT trip_id, string_agg(stop_id, '>' ORDER BY stop_sequence) AS pattern, CAST(count(*) AS INTEGER) AS stops
  FROM clean_stop_times WHERE trip_id IN (SELECT trip_id FROM clean_trips) GROUP BY trip_id)
SELECT t.route_id, p.pattern, p.stops, count(*) AS trips
FROM p JOIN clean_trips t ON t.trip_id = p.trip_id GROUP BY t.route_id, p.pattern, p.stops
