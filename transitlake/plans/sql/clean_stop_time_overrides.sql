-- CLEAN stop_time_overrides: exact repeated rows removed.
SELECT DISTINCT * FROM stop_time_overrides
