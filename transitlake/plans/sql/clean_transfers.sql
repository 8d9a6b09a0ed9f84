-- CLEAN transfers: both stop ids required, one row per directed stop pair.
SELECT * FROM transfers
WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY from_stop_id, to_stop_id
  ORDER BY transfer_type ASC NULLS LAST, min_transfer_time ASC NULLS LAST,
           from_route_id ASC NULLS LAST, to_route_id ASC NULLS LAST,
           from_trip_id ASC NULLS LAST, to_trip_id ASC NULLS LAST) = 1
