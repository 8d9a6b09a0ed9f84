-- Running trips and their total running seconds per route and date.
SELECT t.route_id, sd.date, count(*) AS trips, CAST(coalesce(sum(d.duration_seconds), 0) AS BIGINT) AS service_seconds
FROM clean_trips t JOIN service_dates sd ON sd.service_id = t.service_id
LEFT JOIN trip_durations d ON d.trip_id = t.trip_id
GROUP BY t.route_id, sd.date
