-- Cleaned routes whose agency id is exactly 'RLX'.
SELECT sha256(CAST(route_id AS VARCHAR)) AS id, route_id, agency_id, route_short_name, route_long_name,
       route_desc, CAST(route_type AS BIGINT) AS route_type, route_url, route_color, route_text_color
FROM clean_routes WHERE agency_id = 'RLX'
