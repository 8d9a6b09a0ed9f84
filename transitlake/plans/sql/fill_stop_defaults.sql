-- Cleaned stops with missing code, zone and URL filled.
SELECT stop_id, coalesce(stop_code, 'UNKNOWN') AS stop_code, stop_name, stop_desc, stop_lat, stop_lon,
       coalesce(zone_id, 'NA') AS zone_id, coalesce(stop_url, '') AS stop_url, location_type,
       parent_station, platform_code
FROM clean_stops
