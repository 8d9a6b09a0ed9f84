-- Cleaned stops whose name contains 'centraal', ignoring case.
SELECT sha256(stop_id) AS id, stop_id, stop_name, stop_lat, stop_lon, stop_code,
       CAST(location_type AS BIGINT) AS location_type
FROM clean_stops WHERE regexp_matches(stop_name, '(?i)centraal')
