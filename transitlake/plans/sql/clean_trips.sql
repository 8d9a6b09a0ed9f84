-- CLEAN trips: trip, route and service ids required, one row per trip_id.
SELECT * FROM (
  SELECT route_id, service_id, trip_id, trip_headsign, trip_short_name,
         CAST(direction_id AS INTEGER) AS direction_id, block_id, shape_id, trip_type
  FROM trips
  WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND service_id IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY trip_id
  ORDER BY route_id ASC NULLS LAST, service_id ASC NULLS LAST, trip_headsign ASC NULLS LAST,
           trip_short_name ASC NULLS LAST, direction_id ASC NULLS LAST, block_id ASC NULLS LAST,
           shape_id ASC NULLS LAST, trip_type ASC NULLS LAST) = 1
