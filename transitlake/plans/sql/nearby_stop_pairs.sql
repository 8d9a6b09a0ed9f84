-- Pairs of platforms within 300 m (haversine on a 6,371 km sphere), compared pairwise.
WITH p AS (SELECT stop_id, stop_lat, stop_lon FROM clean_stops WHERE location_type IS NULL OR location_type = 0),
d AS (
  SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
         2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin((radians(b.stop_lat) - radians(a.stop_lat)) / 2), 2)
           + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
             * pow(sin((radians(b.stop_lon) - radians(a.stop_lon)) / 2), 2)))) AS meters
  FROM p a JOIN p b ON a.stop_id < b.stop_id
  WHERE abs(a.stop_lat - b.stop_lat) < 0.01)
SELECT stop_a, stop_b, meters FROM d WHERE meters <= 300
