-- Missing required fields of the published record contracts, per cleaned row.
SELECT 'Route' AS contract, sha256(CAST(route_id AS VARCHAR)) AS id, 'route_id' AS field, 'missing' AS reason
  FROM clean_routes WHERE route_id IS NULL
UNION ALL SELECT 'Trip', sha256(trip_id), f, 'missing' FROM (
  SELECT trip_id, unnest([CASE WHEN route_id IS NULL THEN 'route_id' END, CASE WHEN service_id IS NULL THEN 'service_id' END,
                          CASE WHEN trip_id IS NULL THEN 'trip_id' END]) AS f FROM clean_trips) WHERE f IS NOT NULL
UNION ALL SELECT 'Stop', sha256(stop_id), f, 'missing' FROM (
  SELECT stop_id, unnest([CASE WHEN stop_id IS NULL THEN 'stop_id' END, CASE WHEN stop_name IS NULL THEN 'stop_name' END,
                          CASE WHEN stop_lat IS NULL THEN 'stop_lat' END, CASE WHEN stop_lon IS NULL THEN 'stop_lon' END]) AS f
  FROM clean_stops) WHERE f IS NOT NULL
UNION ALL SELECT 'StopTime', sha256(concat_ws(':', trip_id, stop_id, CAST(stop_sequence AS VARCHAR))), f, 'missing' FROM (
  SELECT trip_id, stop_id, stop_sequence,
         unnest([CASE WHEN trip_id IS NULL THEN 'trip_id' END, CASE WHEN arrival_time IS NULL THEN 'arrival_time' END,
                 CASE WHEN departure_time IS NULL THEN 'departure_time' END, CASE WHEN stop_id IS NULL THEN 'stop_id' END,
                 CASE WHEN stop_sequence IS NULL THEN 'stop_sequence' END]) AS f
  FROM clean_stop_times) WHERE f IS NOT NULL
UNION ALL SELECT 'Transfer', sha256(concat_ws(':', CAST(from_stop_id AS VARCHAR), CAST(to_stop_id AS VARCHAR))), f, 'missing' FROM (
  SELECT from_stop_id, to_stop_id, unnest([CASE WHEN from_stop_id IS NULL THEN 'from_stop_id' END,
                                           CASE WHEN to_stop_id IS NULL THEN 'to_stop_id' END]) AS f
  FROM clean_transfers) WHERE f IS NOT NULL
