-- Per stop: distinct routes and trips of cleaned trips calling there, and calls.
SELECT c.stop_id, count(DISTINCT t.route_id) AS routes, count(DISTINCT c.trip_id) AS trips, count(*) AS calls
FROM clean_stop_times c JOIN clean_trips t ON t.trip_id = c.trip_id GROUP BY c.stop_id
