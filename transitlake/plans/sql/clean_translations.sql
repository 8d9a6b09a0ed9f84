-- CLEAN translations: exact repeated rows removed.
SELECT DISTINCT * FROM translations
