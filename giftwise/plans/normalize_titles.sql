-- Standard form of seven legacy titles.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id, CASE lower(rtrim(tit)) WHEN 'stg.' THEN 'Stichting' WHEN 'red.' THEN 'Redactie' WHEN 'ver.' THEN 'Vereniging'
         WHEN 'diaconie' THEN '' WHEN 'diakonie' THEN '' WHEN 'dhr./mw.' THEN 'Dhr./Mw.' WHEN 'dhr./mw' THEN 'Dhr./Mw.'
         ELSE tit END AS title FROM selected
