-- First names typed into the initials field moved to the first-name field.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id,
       CASE WHEN (voornaam IS NULL OR voornaam = '') AND na2 IS NOT NULL AND na2 <> '' AND na2 <> '---' AND NOT contains(na2, '.') THEN na2 ELSE voornaam END AS voornaam,
       CASE WHEN (voornaam IS NULL OR voornaam = '') AND na2 IS NOT NULL AND na2 <> '' AND na2 <> '---' AND NOT contains(na2, '.') THEN substring(na2, 1, 1) || '.' ELSE na2 END AS na2
FROM selected
