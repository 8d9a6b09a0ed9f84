-- Cleaned trips of route 10000000000, as Trip records.
SELECT sha256(trip_id) AS id, route_id, service_id, trip_id, trip_headsign, trip_short_name,
       CAST(direction_id AS BIGINT) AS direction_id, block_id, shape_id, CAST(trip_type AS BIGINT) AS trip_type
FROM clean_trips WHERE route_id = 10000000000
