-- Keys held by two or more valid rows, per table, with their distinct-row counts.
WITH v_agency AS (
  SELECT agency_id, trim(agency_name, ' ') AS agency_name, agency_url, agency_timezone, lower(agency_lang) AS agency_lang
  FROM agency
), v_routes AS (
  SELECT route_id, agency_id, trim(route_short_name, ' ') AS route_short_name, trim(route_long_name, ' ') AS route_long_name,
         route_desc,
         CASE WHEN regexp_matches(route_type, '^ *[+-]?[0-9]+(\.[0-9]*)? *$')
              THEN TRY_CAST(regexp_extract(route_type, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS route_type,
         route_url, route_color, route_text_color
  FROM routes WHERE route_id IS NOT NULL
), v_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND service_id IS NOT NULL
), v_stops AS (
  SELECT * FROM (
    SELECT stop_id, stop_code, upper(stop_name) AS stop_name, stop_desc,
           CASE WHEN regexp_matches(stop_lat, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
                THEN TRY_CAST(trim(stop_lat, ' ') AS DOUBLE) END AS stop_lat,
           CASE WHEN regexp_matches(stop_lon, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
                THEN TRY_CAST(trim(stop_lon, ' ') AS DOUBLE) END AS stop_lon,
           zone_id, stop_url, location_type, parent_station, platform_code
    FROM stops)
  WHERE stop_id IS NOT NULL AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
), v_stop_times AS (
  SELECT * FROM (
    SELECT trip_id, arrival_time, departure_time, stop_id,
           CASE WHEN regexp_matches(stop_sequence, '^ *[+-]?[0-9]+(\.[0-9]*)? *$')
                THEN TRY_CAST(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS stop_sequence,
           stop_headsign, pickup_type, drop_off_type, shape_dist_traveled
    FROM stop_times)
  WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    AND (arrival_time IS NULL OR regexp_matches(arrival_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$'))
    AND (departure_time IS NULL OR regexp_matches(departure_time, '^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$'))
), v_calendar AS (
  SELECT * FROM (
    SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
           CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_STRPTIME(start_date, '%Y%m%d')::DATE END AS start_date,
           CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_STRPTIME(end_date, '%Y%m%d')::DATE END AS end_date
    FROM calendar)
  WHERE service_id IS NOT NULL AND end_date >= start_date
), v_transfers AS (
  SELECT * FROM transfers WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
)
SELECT 'agency' AS table_name, agency_id AS key_value, count(*) AS rows, count(DISTINCT v) AS distinct_rows
FROM (SELECT agency_id, v_agency AS v FROM v_agency) GROUP BY agency_id HAVING count(*) >= 2
UNION ALL
SELECT 'routes', CAST(route_id AS VARCHAR), count(*), count(DISTINCT v)
FROM (SELECT route_id, v_routes AS v FROM v_routes) GROUP BY route_id HAVING count(*) >= 2
UNION ALL
SELECT 'trips', trip_id, count(*), count(DISTINCT v)
FROM (SELECT trip_id, v_trips AS v FROM v_trips) GROUP BY trip_id HAVING count(*) >= 2
UNION ALL
SELECT 'stops', stop_id, count(*), count(DISTINCT v)
FROM (SELECT stop_id, v_stops AS v FROM v_stops) GROUP BY stop_id HAVING count(*) >= 2
UNION ALL
SELECT 'stop_times', trip_id || ':' || CAST(stop_sequence AS VARCHAR), count(*), count(DISTINCT v)
FROM (SELECT trip_id, stop_sequence, v_stop_times AS v FROM v_stop_times) GROUP BY trip_id, stop_sequence HAVING count(*) >= 2
UNION ALL
SELECT 'calendar', CAST(service_id AS VARCHAR), count(*), count(DISTINCT v)
FROM (SELECT service_id, v_calendar AS v FROM v_calendar) GROUP BY service_id HAVING count(*) >= 2
UNION ALL
SELECT 'transfers', CAST(from_stop_id AS VARCHAR) || ':' || CAST(to_stop_id AS VARCHAR), count(*), count(DISTINCT v)
FROM (SELECT from_stop_id, to_stop_id, v_transfers AS v FROM v_transfers) GROUP BY from_stop_id, to_stop_id HAVING count(*) >= 2
