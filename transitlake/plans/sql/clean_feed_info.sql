-- CLEAN feed_info: publisher trimmed, language lower-cased, dates parsed, distinct rows.
SELECT DISTINCT trim(feed_publisher_name, ' ') AS feed_publisher_name, feed_publisher_url,
       lower(feed_lang) AS feed_lang,
       CASE WHEN regexp_matches(feed_start_date, '^[0-9]{8}$') THEN TRY_STRPTIME(feed_start_date, '%Y%m%d')::DATE END AS feed_start_date,
       CASE WHEN regexp_matches(feed_end_date, '^[0-9]{8}$') THEN TRY_STRPTIME(feed_end_date, '%Y%m%d')::DATE END AS feed_end_date,
       feed_version
FROM feed_info
