-- Created date and resolved modified date per selected contact.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id, bdat AS created_date, CASE WHEN mutd = DATE '1970-01-01' THEN bdat ELSE mutd END AS modified_date
FROM selected
