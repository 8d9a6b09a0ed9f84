-- The first 100 cleaned routes by numeric route id, as Route records.
SELECT sha256(CAST(route_id AS VARCHAR)) AS id, route_id, agency_id, route_short_name, route_long_name,
       route_desc, CAST(route_type AS BIGINT) AS route_type, route_url, route_color, route_text_color
FROM clean_routes ORDER BY route_id LIMIT 100
