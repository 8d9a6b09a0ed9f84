-- Stops reachable from '80000000000' within 3 directed edges, with the fewest edges.
WITH RECURSIVE r(stop_id, hops) AS (
  SELECT '80000000000', 0
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN network_edge_rows e ON e.src = r.stop_id WHERE r.hops < 3)
SELECT stop_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY stop_id
