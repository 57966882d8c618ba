-- Address owner, packed e-mail list and flag set per contact.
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
),
hk AS (
    SELECT contact_id, voornaam, lower(rtrim(pos)) AS p, lower(rtrim(CASE WHEN huisnr IS NULL THEN ad1
         WHEN regexp_full_match(huisnr, '[0-9]*') THEN concat_ws(' ', ad1, huisnr)
         ELSE concat_ws(' ', ad1, regexp_extract(huisnr, '^[0-9]*'),
                        trim(trim(regexp_extract(huisnr, '(?s)^[0-9]*(.*)$', 1), '/'), '-')) END)) AS a,
           coalesce(contains(lower(cod), 'syh') AND NOT contains(lower(cod), 'opa'), false) AS member,
           coalesce((contains(lower(cod), 'sym') OR contains(lower(cod), 'sy1') OR contains(lower(cod), 'sse')
                     OR contains(lower(cod), 'sye')) AND NOT contains(lower(cod), 'syh'), false)
             AND voornaam IS NOT NULL AND voornaam <> 'geenSYHhoofdadres' AS head
    FROM latest
), links AS (
    SELECT m.contact_id,
           CASE WHEN m.member AND m.p <> '' AND m.a <> ''
                THEN (SELECT min(h.contact_id) FROM hk h WHERE h.head AND h.p = m.p AND h.a = m.a) END AS address_owner,
           CAST(CASE WHEN m.member AND m.p <> '' AND m.a <> ''
                THEN (SELECT count(*) FROM hk h WHERE h.head AND h.p = m.p AND h.a = m.a) ELSE 0 END AS INTEGER) AS head_count,
           CASE WHEN m.member THEN 'legacy extra' ELSE 'legacy' END AS origin,
           CASE WHEN m.voornaam = 'geenSYHhoofdadres' THEN '' ELSE m.voornaam END AS first_name
    FROM hk m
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
),
wide AS (
    SELECT l.contact_id, CAST(h.address_owner AS VARCHAR) AS owner,
           CASE WHEN len(p.vals) = 0 THEN ',' ELSE array_to_string(p.vals, ',') || ',,' END AS emails, l.cod AS flags
    FROM latest l JOIN links h ON h.contact_id = l.contact_id JOIN packed p ON p.contact_id = l.contact_id
    UNION ALL
    SELECT contact_id, CAST(parent_id AS VARCHAR), CASE WHEN key_type = 'EA' THEN value || ',,' ELSE ',' END, cod FROM surrogates
    UNION ALL
    SELECT DISTINCT contact_id, NULL, ',', NULL FROM editors WHERE contact_id NOT IN (SELECT contact_id FROM selected)
)
SELECT contact_id, 'address_owner' AS feed, owner AS value FROM wide
UNION ALL SELECT contact_id, 'emails', emails FROM wide
UNION ALL SELECT contact_id, 'flags', flags FROM wide
