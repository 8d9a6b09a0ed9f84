-- Timed hops per ordered stop pair: count, min, max and mean seconds.
SELECT from_stop_id, to_stop_id, count(*) AS hops, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       avg(seconds) AS avg_seconds
FROM hop_rows WHERE seconds IS NOT NULL GROUP BY from_stop_id, to_stop_id
