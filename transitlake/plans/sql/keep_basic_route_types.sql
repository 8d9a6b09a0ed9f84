-- Cleaned routes with a basic route type.
SELECT * FROM clean_routes WHERE route_type IN (0, 1, 2, 3, 4, 5, 6, 7, 11, 12)
