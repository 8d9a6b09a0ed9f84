-- Each stop's translated name per language: id matches first, then name matches.
WITH tr AS (
  SELECT lower(trim(language, ' ')) AS language, translation, record_id, field_value FROM clean_translations
  WHERE table_name = 'stops' AND field_name = 'stop_name' AND translation IS NOT NULL),
m AS (
  SELECT s.stop_id, tr.language, tr.translation, 0 AS prio FROM tr JOIN clean_stops s ON tr.record_id = s.stop_id
  UNION ALL
  SELECT s.stop_id, tr.language, tr.translation, 1 AS prio FROM tr JOIN clean_stops s
    ON tr.record_id IS NULL AND upper(tr.field_value) = s.stop_name)
SELECT stop_id, language, translation FROM m
QUALIFY row_number() OVER (PARTITION BY stop_id, language ORDER BY prio, translation) = 1
