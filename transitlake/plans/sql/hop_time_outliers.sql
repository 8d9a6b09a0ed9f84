-- Hops below zero or above three times their pair's lower median (pairs with 5+ hops).
WITH h AS (SELECT * FROM hop_rows WHERE seconds IS NOT NULL),
r AS (SELECT from_stop_id, to_stop_id, seconds,
             row_number() OVER (PARTITION BY from_stop_id, to_stop_id ORDER BY seconds) AS rn,
             count(*) OVER (PARTITION BY from_stop_id, to_stop_id) AS n
      FROM h),
m AS (SELECT from_stop_id, to_stop_id, max(n) AS n, min(seconds) FILTER (WHERE rn >= ceil(n / 2.0)) AS median_seconds
      FROM r GROUP BY from_stop_id, to_stop_id)
SELECT h.trip_id, h.from_sequence, h.from_stop_id, h.to_stop_id, h.seconds, m.median_seconds
FROM h JOIN m USING (from_stop_id, to_stop_id)
WHERE h.seconds < 0 OR (m.n >= 5 AND h.seconds > 3 * m.median_seconds)
