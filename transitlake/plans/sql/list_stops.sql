-- The first 100 cleaned stops by stop id, as Stop records.
SELECT sha256(stop_id) AS id, stop_id, stop_name, stop_lat, stop_lon, stop_code,
       CAST(location_type AS BIGINT) AS location_type
FROM clean_stops ORDER BY stop_id LIMIT 100
