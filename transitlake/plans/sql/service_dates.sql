-- Every date each service runs: weekly pattern plus added dates, minus removed dates.
WITH pattern AS (
  SELECT service_id, CAST(d AS DATE) AS date FROM (
    SELECT *, unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS d
    FROM clean_calendar)
  WHERE (CASE dayofweek(d) WHEN 0 THEN sunday WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday
         WHEN 4 THEN thursday WHEN 5 THEN friday ELSE saturday END) = 1),
added AS (SELECT service_id, date FROM clean_calendar_dates WHERE exception_type = 1),
removed AS (SELECT service_id, date FROM clean_calendar_dates WHERE exception_type = 2)
SELECT DISTINCT service_id, date FROM (SELECT * FROM pattern UNION ALL SELECT * FROM added) x
WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.service_id = x.service_id AND r.date = x.date)
