-- Own e-mail addresses of each contact in slot order.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY mutd DESC NULLS LAST, relatienr NULLS FIRST, tit NULLS FIRST, na2 NULLS FIRST, hisn NULLS FIRST, na1 NULLS FIRST, voornaam NULLS FIRST, tav NULLS FIRST, inforegel NULLS FIRST, ad1 NULLS FIRST, huisnr NULLS FIRST, pos NULLS FIRST, pla NULLS FIRST, lan NULLS FIRST, cod NULLS FIRST, bdat NULLS FIRST, mutd NULLS FIRST, opc NULLS FIRST) AS rn
        FROM selected)
    WHERE rn = 1
),
parsed AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id,
           CASE WHEN lower(rtrim(sleutelcd)) = 'tn' THEN 'TN' ELSE 'EA' END AS key_type,
           volgnummer AS slot, codebalk,
           split_part(informatie, '/', 1) AS owner_title, split_part(informatie, '/', 2) AS owner_first,
           split_part(informatie, '/', 3) AS owner_prefix, split_part(informatie, '/', 4) AS owner_surname,
           CASE WHEN lower(rtrim(sleutelcd)) = 'tn' THEN ltrim(split_part(sleutelwrd, '         ', 2)) ELSE '' END AS phone,
           CASE WHEN lower(rtrim(sleutelcd)) = 'tn' THEN '' ELSE sleutelwrd END AS email,
           informatie
    FROM relation_keys
    WHERE lower(rtrim(sleutelcd)) IN ('tn', 'ea') AND generiek = 0
      AND regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
),
own AS (
    SELECT l.contact_id, p.slot, min(p.email) AS v
    FROM latest l JOIN parsed p ON p.contact_id = l.contact_id
    WHERE p.key_type = 'EA' AND p.slot BETWEEN 1 AND 6
      AND (lower(rtrim(p.informatie)) IN ('', '///')
           OR lower(rtrim(p.informatie)) = lower(rtrim(concat_ws('/', l.tit, l.na2, l.hisn, l.na1)))
           OR lower(rtrim(p.owner_first)) = lower(rtrim(l.voornaam)))
    GROUP BY l.contact_id, p.slot
), packed AS (
    SELECT l.contact_id, list_filter([o1.v, o2.v, o3.v, o4.v, o5.v, o6.v], lambda x: x IS NOT NULL) AS vals
    FROM latest l
    LEFT JOIN own o1 ON o1.contact_id = l.contact_id AND o1.slot = 1
    LEFT JOIN own o2 ON o2.contact_id = l.contact_id AND o2.slot = 2
    LEFT JOIN own o3 ON o3.contact_id = l.contact_id AND o3.slot = 3
    LEFT JOIN own o4 ON o4.contact_id = l.contact_id AND o4.slot = 4
    LEFT JOIN own o5 ON o5.contact_id = l.contact_id AND o5.slot = 5
    LEFT JOIN own o6 ON o6.contact_id = l.contact_id AND o6.slot = 6
)
SELECT contact_id, CASE WHEN len(vals) = 0 THEN ',' ELSE array_to_string(vals, ',') || ',,' END AS emails,
       coalesce(vals[1], '') AS email_1,
       coalesce(vals[2], '') AS email_2,
       coalesce(vals[3], '') AS email_3,
       coalesce(vals[4], '') AS email_4,
       coalesce(vals[5], '') AS email_5,
       coalesce(vals[6], '') AS email_6
FROM packed
