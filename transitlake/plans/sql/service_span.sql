-- First and last running date and running days per service.
SELECT service_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days
FROM service_dates GROUP BY service_id
