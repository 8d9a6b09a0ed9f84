-- The cleaned stops that call overrides name.
SELECT sha256(stop_id) AS id, stop_id, stop_name, stop_lat, stop_lon, stop_code,
       CAST(location_type AS BIGINT) AS location_type
FROM clean_stops WHERE stop_id IN (SELECT stop_id FROM clean_stop_time_overrides)
