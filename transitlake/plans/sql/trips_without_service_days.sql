-- Cleaned trips whose service never runs.
SELECT trip_id, route_id, service_id FROM clean_trips
WHERE service_id NOT IN (SELECT service_id FROM service_dates)
