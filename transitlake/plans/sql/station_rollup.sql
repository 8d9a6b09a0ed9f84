-- Calls rolled up from platforms to parent stations.
SELECT coalesce(s.parent_station, s.stop_id) AS station_id, count(DISTINCT c.stop_id) AS platforms,
       count(*) AS calls, count(DISTINCT c.trip_id) AS trips
FROM clean_stop_times c JOIN clean_stops s ON s.stop_id = c.stop_id GROUP BY 1
