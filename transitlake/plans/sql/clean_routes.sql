-- CLEAN routes: route_type parsed as an integer, names trimmed, one row per route_id.
SELECT * FROM (
  SELECT route_id, agency_id, trim(route_short_name, ' ') AS route_short_name,
         trim(route_long_name, ' ') AS route_long_name, route_desc,
         CASE WHEN regexp_matches(CAST(route_type AS VARCHAR), '^ *[+-]?[0-9]+(\.[0-9]*)? *$')
              THEN TRY_CAST(regexp_extract(CAST(route_type AS VARCHAR), '^ *([+-]?[0-9]+)', 1) AS INTEGER)
         END AS route_type,
         route_url, route_color, route_text_color
  FROM routes
  WHERE route_id IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY route_id
  ORDER BY agency_id ASC NULLS LAST, route_short_name ASC NULLS LAST, route_long_name ASC NULLS LAST,
           route_desc ASC NULLS LAST, route_type ASC NULLS LAST, route_url ASC NULLS LAST,
           route_color ASC NULLS LAST, route_text_color ASC NULLS LAST) = 1
