-- Least scheduled seconds from '80000000000' over fastest hops and transfers.
WITH RECURSIVE w AS (
  SELECT src, dst, min(weight) AS weight FROM (
    SELECT from_stop_id AS src, to_stop_id AS dst, greatest(min(seconds), 0) AS weight
    FROM hop_rows WHERE seconds IS NOT NULL GROUP BY from_stop_id, to_stop_id
    UNION ALL
    SELECT CAST(from_stop_id AS VARCHAR), CAST(to_stop_id AS VARCHAR), CAST(coalesce(min_transfer_time, 0) AS BIGINT)
    FROM clean_transfers WHERE transfer_type IN (0, 1, 2))
  GROUP BY src, dst),
d(stop_id, seconds) USING KEY (stop_id) AS (
  SELECT '80000000000', CAST(0 AS BIGINT)
  UNION
  SELECT w.dst, min(d.seconds + w.weight) FROM d JOIN w ON w.src = d.stop_id
  LEFT JOIN recurring.d AS cur ON cur.stop_id = w.dst
  GROUP BY w.dst, cur.seconds
  HAVING cur.seconds IS NULL OR min(d.seconds + w.weight) < cur.seconds)
SELECT stop_id, seconds FROM d
