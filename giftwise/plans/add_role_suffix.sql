-- Surname with the church-role suffix.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id,
       CASE WHEN contains(lower(cod), 'tgn') THEN concat_ws(' ', nullif(CASE lower(rtrim(tit)) WHEN 'stg.' THEN 'Stichting' WHEN 'red.' THEN 'Redactie' WHEN 'ver.' THEN 'Vereniging'
         WHEN 'diaconie' THEN '' WHEN 'diakonie' THEN '' WHEN 'dhr./mw.' THEN 'Dhr./Mw.' WHEN 'dhr./mw' THEN 'Dhr./Mw.'
         ELSE tit END, ''),
                  nullif(CASE WHEN (voornaam IS NULL OR voornaam = '') AND na2 IS NOT NULL AND na2 <> '' AND na2 <> '---' AND NOT contains(na2, '.') THEN substring(na2, 1, 1) || '.' ELSE na2 END, ''),
                  nullif(hisn, ''), nullif(na1, '')) ELSE na1 END
       || CASE WHEN contains(lower(cod), 'kdi') THEN ' (diaconie)'
               WHEN contains(lower(cod), 'kor') AND NOT contains(lower(cod), 'wakord') THEN
                    CASE WHEN contains(lower(cod), 'k05') OR contains(lower(cod), 'k08') OR contains(lower(cod), 'k09')
                              OR contains(lower(cod), 'k12') OR contains(lower(cod), 'k13') OR contains(lower(cod), 'k14')
                              OR contains(lower(cod), 'k15') OR contains(lower(cod), 'k22')
                         THEN ' (secretariaat)' ELSE ' (scriba)' END
               ELSE '' END AS surname
FROM selected
