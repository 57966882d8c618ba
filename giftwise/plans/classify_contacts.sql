-- Organisation or person by the organisation flag.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id, CASE WHEN contains(lower(cod), 'tgn') THEN 'org' ELSE 'person' END AS contact_type FROM selected
