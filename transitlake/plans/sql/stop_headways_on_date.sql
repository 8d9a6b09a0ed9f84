-- Gaps between consecutive departures per stop on 2027-03-15.
WITH d AS (
  SELECT c.stop_id, c.dep_s FROM timed_call_rows c JOIN clean_trips t ON t.trip_id = c.trip_id
  WHERE c.dep_s IS NOT NULL
    AND t.service_id IN (SELECT service_id FROM service_dates WHERE date = DATE '2027-03-15')),
g AS (SELECT stop_id, dep_s, dep_s - lag(dep_s) OVER (PARTITION BY stop_id ORDER BY dep_s) AS gap FROM d)
SELECT stop_id, count(*) AS departures, min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds,
       (max(dep_s) - min(dep_s)) / (count(*) - 1) AS avg_gap_seconds
FROM g GROUP BY stop_id HAVING count(*) >= 2
