-- Rejected raw rows counted per table and first failing reason.
WITH r AS (
  SELECT 'routes' AS table_name, CASE WHEN route_id IS NULL THEN 'null_key' END AS reason FROM routes
  UNION ALL
  SELECT 'trips', CASE WHEN trip_id IS NULL OR route_id IS NULL OR service_id IS NULL THEN 'null_key' END FROM trips
  UNION ALL
  SELECT 'stops',
         CASE WHEN stop_id IS NULL THEN 'null_key'
              WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'bad_coordinate' END
  FROM (SELECT stop_id,
          CASE WHEN regexp_matches(stop_lat, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
               THEN TRY_CAST(trim(stop_lat, ' ') AS DOUBLE) END AS lat,
          CASE WHEN regexp_matches(stop_lon, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
               THEN TRY_CAST(trim(stop_lon, ' ') AS DOUBLE) END AS lon
        FROM stops)
  UNION ALL
  SELECT 'stop_times',
         CASE WHEN trip_id IS NULL OR stop_id IS NULL OR seq IS NULL THEN 'null_key'
              WHEN NOT ((arrival_time IS NULL OR regexp_matches(arrival_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$'))
                    AND (departure_time IS NULL OR regexp_matches(departure_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$')))
              THEN 'bad_time' END
  FROM (SELECT trip_id, stop_id, arrival_time, departure_time,
          CASE WHEN regexp_matches(stop_sequence, '^ *[+-]?[0-9]+(\.[0-9]*)? *$')
               THEN TRY_CAST(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS seq
        FROM stop_times)
  UNION ALL
  SELECT 'calendar',
         CASE WHEN service_id IS NULL THEN 'null_key' WHEN NOT coalesce(e >= s, false) THEN 'bad_range' END
  FROM (SELECT service_id,
          CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_STRPTIME(start_date, '%Y%m%d')::DATE END AS s,
          CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_STRPTIME(end_date, '%Y%m%d')::DATE END AS e
        FROM calendar)
  UNION ALL
  SELECT 'calendar_dates',
         CASE WHEN service_id IS NULL OR d IS NULL THEN 'null_key'
              WHEN NOT coalesce(exception_type IN (1, 2), false) THEN 'bad_type' END
  FROM (SELECT service_id, exception_type,
          CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE END AS d
        FROM calendar_dates)
  UNION ALL
  SELECT 'transfers', CASE WHEN from_stop_id IS NULL OR to_stop_id IS NULL THEN 'null_key' END FROM transfers
)
SELECT table_name, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY table_name, reason
