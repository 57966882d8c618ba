-- Display name of each organisation.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id, concat_ws(' ', nullif(CASE lower(rtrim(tit)) WHEN 'stg.' THEN 'Stichting' WHEN 'red.' THEN 'Redactie' WHEN 'ver.' THEN 'Vereniging'
         WHEN 'diaconie' THEN '' WHEN 'diakonie' THEN '' WHEN 'dhr./mw.' THEN 'Dhr./Mw.' WHEN 'dhr./mw' THEN 'Dhr./Mw.'
         ELSE tit END, ''),
                  nullif(CASE WHEN (voornaam IS NULL OR voornaam = '') AND na2 IS NOT NULL AND na2 <> '' AND na2 <> '---' AND NOT contains(na2, '.') THEN substring(na2, 1, 1) || '.' ELSE na2 END, ''),
                  nullif(hisn, ''), nullif(na1, '')) AS org_name FROM selected WHERE contains(lower(cod), 'tgn')
