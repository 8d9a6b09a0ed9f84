-- Connected components of the undirected stop network, labelled by their smallest stop id.
WITH RECURSIVE e AS (
  SELECT src, dst FROM network_edge_rows WHERE src <> dst
  UNION SELECT dst, src FROM network_edge_rows WHERE src <> dst),
nodes AS (
  SELECT stop_id AS node FROM clean_stop_times
  UNION SELECT CAST(from_stop_id AS VARCHAR) FROM clean_transfers
  UNION SELECT CAST(to_stop_id AS VARCHAR) FROM clean_transfers),
l(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, min(l.label) FROM l JOIN e ON e.src = l.node
  LEFT JOIN recurring.l AS cur ON cur.node = e.dst
  GROUP BY e.dst, cur.label
  HAVING min(l.label) < cur.label)
SELECT node AS stop_id, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM l
