-- Departure board of stop '80000000000' on 2027-03-15 in clock order.
SELECT c.trip_id, c.stop_sequence, t.route_id, t.trip_headsign, c.departure_time, c.dep_s AS departure_seconds
FROM timed_call_rows c JOIN clean_trips t ON t.trip_id = c.trip_id
WHERE c.stop_id = '80000000000' AND c.departure_time IS NOT NULL
  AND t.service_id IN (SELECT service_id FROM service_dates WHERE date = DATE '2027-03-15')
ORDER BY departure_seconds, c.trip_id
