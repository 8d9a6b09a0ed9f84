-- Cleaned stops with no call, directly or through a served child platform.
WITH direct AS (SELECT * FROM clean_stops WHERE stop_id IN (SELECT stop_id FROM clean_stop_times)),
served AS (SELECT stop_id FROM direct UNION SELECT parent_station FROM direct WHERE parent_station IS NOT NULL)
SELECT stop_id, stop_name, location_type FROM clean_stops WHERE stop_id NOT IN (SELECT stop_id FROM served)
