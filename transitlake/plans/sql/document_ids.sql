-- Rows per deterministic document id, per cleaned table.
SELECT 'agency' AS table_name, sha256(concat_ws(':', agency_id)) AS _id, count(*) AS rows FROM clean_agency GROUP BY 2
UNION ALL SELECT 'routes', sha256(concat_ws(':', CAST(route_id AS VARCHAR))), count(*) FROM clean_routes GROUP BY 2
UNION ALL SELECT 'trips', sha256(concat_ws(':', trip_id)), count(*) FROM clean_trips GROUP BY 2
UNION ALL SELECT 'stops', sha256(concat_ws(':', stop_id)), count(*) FROM clean_stops GROUP BY 2
UNION ALL SELECT 'stop_times', sha256(concat_ws(':', trip_id, stop_id, CAST(stop_sequence AS VARCHAR))), count(*)
  FROM clean_stop_times GROUP BY 2
UNION ALL SELECT 'calendar', sha256(concat_ws(':', CAST(service_id AS VARCHAR))), count(*) FROM clean_calendar GROUP BY 2
UNION ALL SELECT 'calendar_dates', sha256(concat_ws(':', CAST(service_id AS VARCHAR), CAST(date AS VARCHAR))), count(*)
  FROM clean_calendar_dates GROUP BY 2
UNION ALL SELECT 'transfers', sha256(concat_ws(':', CAST(from_stop_id AS VARCHAR), CAST(to_stop_id AS VARCHAR))), count(*)
  FROM clean_transfers GROUP BY 2
UNION ALL SELECT 'feed_info', sha256(concat_ws(':', feed_publisher_name, feed_version)), count(*) FROM clean_feed_info GROUP BY 2
UNION ALL SELECT 'translations', sha256(concat_ws(':', table_name, field_name, language, record_id)), count(*)
  FROM clean_translations GROUP BY 2
UNION ALL SELECT 'stop_time_overrides', sha256(concat_ws(':', trip_id, stop_id, CAST(stop_sequence AS VARCHAR))), count(*)
  FROM clean_stop_time_overrides GROUP BY 2
