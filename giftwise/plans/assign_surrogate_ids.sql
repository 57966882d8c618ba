-- Dense ids for extra contacts after the highest id in use.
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
extras AS (
    SELECT l.contact_id AS parent_id, p.key_type, p.slot,
           CASE WHEN p.key_type = 'EA' THEN p.email ELSE p.phone END AS value,
           p.owner_title AS title, p.owner_first AS initials,
           CASE WHEN p.owner_surname <> '' THEN p.owner_prefix ELSE l.hisn END AS prefix,
           CASE WHEN p.owner_surname <> '' THEN p.owner_surname
                WHEN lower(rtrim(p.owner_title)) = 'mw.' THEN l.na1
                ELSE split_part(l.na1, '-', 1) END AS surname,
           l.cod || 'AGP' AS cod, l.mutd AS modified_date
    FROM latest l JOIN parsed p ON p.contact_id = l.contact_id
    WHERE (p.key_type = 'EA' OR (p.key_type = 'TN' AND lower(rtrim(p.codebalk)) = 'mob'))
      AND p.informatie IS NOT NULL AND lower(rtrim(p.informatie)) NOT IN ('', '///')
      AND lower(rtrim(p.informatie)) <> lower(rtrim(concat_ws('/', l.tit, l.na2, l.hisn, l.na1)))
      AND lower(rtrim(p.owner_first)) <> lower(rtrim(l.voornaam))
),
surrogates AS (
    SELECT (SELECT max(id) FROM (SELECT contact_id AS id FROM selected UNION ALL SELECT contact_id FROM editors))
           + row_number() OVER (ORDER BY parent_id NULLS FIRST, key_type NULLS FIRST, slot NULLS FIRST, value NULLS FIRST,
                                title NULLS FIRST, initials NULLS FIRST, prefix NULLS FIRST, surname NULLS FIRST) AS contact_id,
           *
    FROM extras
)
SELECT contact_id, parent_id, key_type, slot, value FROM surrogates
