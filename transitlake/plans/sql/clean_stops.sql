-- CLEAN stops: names upper-cased, coordinates parsed (decimal point, NaN allowed),
-- id required and coordinates in range, then one row per stop_id.
SELECT * FROM (
  SELECT stop_id, stop_code, upper(stop_name) AS stop_name, stop_desc,
         CASE WHEN regexp_matches(stop_lat, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
              THEN TRY_CAST(trim(stop_lat, ' ') AS DOUBLE) END AS stop_lat,
         CASE WHEN regexp_matches(stop_lon, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$')
              THEN TRY_CAST(trim(stop_lon, ' ') AS DOUBLE) END AS stop_lon,
         zone_id, stop_url, location_type, parent_station, platform_code
  FROM stops
)
WHERE stop_id IS NOT NULL
  AND stop_lat BETWEEN -90 AND 90 AND NOT isnan(stop_lat)
  AND stop_lon BETWEEN -180 AND 180 AND NOT isnan(stop_lon)
QUALIFY row_number() OVER (
  PARTITION BY stop_id
  ORDER BY stop_code ASC NULLS LAST, stop_name ASC NULLS LAST, stop_desc ASC NULLS LAST,
           stop_lat ASC NULLS LAST, stop_lon ASC NULLS LAST, zone_id ASC NULLS LAST,
           stop_url ASC NULLS LAST, location_type ASC NULLS LAST, parent_station ASC NULLS LAST,
           platform_code ASC NULLS LAST) = 1
