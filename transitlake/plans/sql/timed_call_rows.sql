-- Cleaned calls with arrival and departure as seconds of the service day.
SELECT *,
  CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
    + CAST(split_part(arrival_time, ':', 3) AS BIGINT) AS arr_s,
  CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
    + CAST(split_part(departure_time, ':', 3) AS BIGINT) AS dep_s
FROM clean_stop_times
