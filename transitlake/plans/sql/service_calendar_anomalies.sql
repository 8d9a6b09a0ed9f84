-- One-day exceptions that add a day on which the service runs anyway, or remove one on which it doesn't.
WITH x AS (
  SELECT d.*, coalesce(d.date BETWEEN c.start_date AND c.end_date
    AND (CASE dayofweek(d.date) WHEN 0 THEN sunday WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday
         WHEN 4 THEN thursday WHEN 5 THEN friday ELSE saturday END) = 1, false) AS runs
  FROM clean_calendar_dates d JOIN clean_calendar c ON c.service_id = d.service_id)
SELECT service_id, date, exception_type FROM x WHERE runs = (exception_type = 1)
