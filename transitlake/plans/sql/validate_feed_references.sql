-- References between cleaned tables that point at no cleaned row, counted per value.
SELECT 'route_agency' AS "check", agency_id AS value, count(*) AS rows FROM clean_routes
  WHERE agency_id IS NOT NULL AND agency_id NOT IN (SELECT agency_id FROM clean_agency WHERE agency_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'trip_route', CAST(route_id AS VARCHAR), count(*) FROM clean_trips
  WHERE route_id NOT IN (SELECT route_id FROM clean_routes) GROUP BY 2
UNION ALL SELECT 'trip_service', CAST(service_id AS VARCHAR), count(*) FROM clean_trips
  WHERE service_id NOT IN (SELECT service_id FROM clean_calendar UNION SELECT service_id FROM clean_calendar_dates) GROUP BY 2
UNION ALL SELECT 'call_trip', trip_id, count(*) FROM clean_stop_times
  WHERE trip_id NOT IN (SELECT trip_id FROM clean_trips) GROUP BY 2
UNION ALL SELECT 'call_stop', stop_id, count(*) FROM clean_stop_times
  WHERE stop_id NOT IN (SELECT stop_id FROM clean_stops) GROUP BY 2
UNION ALL SELECT 'transfer_from', CAST(from_stop_id AS VARCHAR), count(*) FROM clean_transfers
  WHERE CAST(from_stop_id AS VARCHAR) NOT IN (SELECT stop_id FROM clean_stops) GROUP BY 2
UNION ALL SELECT 'transfer_to', CAST(to_stop_id AS VARCHAR), count(*) FROM clean_transfers
  WHERE CAST(to_stop_id AS VARCHAR) NOT IN (SELECT stop_id FROM clean_stops) GROUP BY 2
UNION ALL SELECT 'override_call', trip_id || ':' || CAST(stop_sequence AS VARCHAR), count(*) FROM clean_stop_time_overrides o
  WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM clean_stop_times c WHERE c.trip_id = o.trip_id AND c.stop_sequence = o.stop_sequence)
  GROUP BY 2
