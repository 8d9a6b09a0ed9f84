-- CLEAN agency: trim names (spaces only), lower-case language, drop phone,
-- one row per agency_id (NULL ids form one group), smallest remaining row first.
SELECT agency_id, agency_name, agency_url, agency_timezone, agency_lang
FROM (
  SELECT agency_id, trim(agency_name, ' ') AS agency_name, agency_url, agency_timezone,
         lower(agency_lang) AS agency_lang
  FROM agency
)
QUALIFY row_number() OVER (
  PARTITION BY agency_id
  ORDER BY agency_name ASC NULLS LAST, agency_url ASC NULLS LAST, agency_timezone ASC NULLS LAST,
           agency_lang ASC NULLS LAST) = 1
