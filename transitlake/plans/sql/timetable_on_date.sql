-- The timetable of 2027-03-15 with active call overrides applied.
WITH run AS (SELECT service_id FROM service_dates WHERE date = DATE '2027-03-15'),
calls AS (SELECT c.* FROM clean_stop_times c JOIN clean_trips t ON t.trip_id = c.trip_id
          WHERE t.service_id IN (SELECT service_id FROM run)),
ov AS (SELECT trip_id, stop_sequence, min(stop_id) AS os FROM clean_stop_time_overrides
       WHERE stop_id IS NOT NULL AND service_id IN (SELECT service_id FROM run) GROUP BY trip_id, stop_sequence)
SELECT c.trip_id, c.stop_sequence, coalesce(ov.os, c.stop_id) AS stop_id, c.stop_id AS original_stop_id,
       c.arrival_time, c.departure_time, ov.os IS NOT NULL AS overridden
FROM calls c LEFT JOIN ov ON ov.trip_id = c.trip_id AND ov.stop_sequence = c.stop_sequence
