-- Contacts per type with an own phone, e-mail address and bank account.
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
banks AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, volgnummer AS slot,
           split_part(sleutelwrd, ' ', 1) AS iban, split_part(sleutelwrd, ' ', 18) AS bic,
           rtrim(split_part(informatie, ';', 1)) AS holder, split_part(informatie, ';', 2) AS city
    FROM relation_keys
    WHERE lower(rtrim(sleutelcd)) = 'ib' AND generiek = 0
      AND regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
),
own_phone AS (
    SELECT l.contact_id, p.slot, min(p.phone) AS v
    FROM latest l JOIN parsed p ON p.contact_id = l.contact_id
    WHERE p.key_type = 'TN' AND p.slot BETWEEN 1 AND 6 AND p.codebalk IS NOT NULL AND lower(rtrim(p.codebalk)) <> 'fax'
      AND (lower(rtrim(p.codebalk)) = 'tel' OR lower(rtrim(p.informatie)) IN ('', '///')
           OR lower(rtrim(p.informatie)) = lower(rtrim(l.tit || '/' || l.na2 || '/' || l.hisn || '/' || l.na1))
           OR lower(rtrim(p.owner_first)) = lower(rtrim(l.voornaam)))
    GROUP BY l.contact_id, p.slot
), packed_phone AS (
    SELECT l.contact_id, list_filter([o1.v, o2.v, o3.v, o4.v, o5.v, o6.v], lambda x: x IS NOT NULL) AS vals
    FROM latest l
    LEFT JOIN own_phone o1 ON o1.contact_id = l.contact_id AND o1.slot = 1
    LEFT JOIN own_phone o2 ON o2.contact_id = l.contact_id AND o2.slot = 2
    LEFT JOIN own_phone o3 ON o3.contact_id = l.contact_id AND o3.slot = 3
    LEFT JOIN own_phone o4 ON o4.contact_id = l.contact_id AND o4.slot = 4
    LEFT JOIN own_phone o5 ON o5.contact_id = l.contact_id AND o5.slot = 5
    LEFT JOIN own_phone o6 ON o6.contact_id = l.contact_id AND o6.slot = 6
),
own_email AS (
    SELECT l.contact_id, p.slot, min(p.email) AS v
    FROM latest l JOIN parsed p ON p.contact_id = l.contact_id
    WHERE p.key_type = 'EA' AND p.slot BETWEEN 1 AND 6
      AND (lower(rtrim(p.informatie)) IN ('', '///')
           OR lower(rtrim(p.informatie)) = lower(rtrim(concat_ws('/', l.tit, l.na2, l.hisn, l.na1)))
           OR lower(rtrim(p.owner_first)) = lower(rtrim(l.voornaam)))
    GROUP BY l.contact_id, p.slot
), packed_email AS (
    SELECT l.contact_id, list_filter([o1.v, o2.v, o3.v, o4.v, o5.v, o6.v], lambda x: x IS NOT NULL) AS vals
    FROM latest l
    LEFT JOIN own_email o1 ON o1.contact_id = l.contact_id AND o1.slot = 1
    LEFT JOIN own_email o2 ON o2.contact_id = l.contact_id AND o2.slot = 2
    LEFT JOIN own_email o3 ON o3.contact_id = l.contact_id AND o3.slot = 3
    LEFT JOIN own_email o4 ON o4.contact_id = l.contact_id AND o4.slot = 4
    LEFT JOIN own_email o5 ON o5.contact_id = l.contact_id AND o5.slot = 5
    LEFT JOIN own_email o6 ON o6.contact_id = l.contact_id AND o6.slot = 6
),
slotted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id, slot
                                     ORDER BY iban NULLS FIRST, bic NULLS FIRST, holder NULLS FIRST, city NULLS FIRST) AS rn
        FROM banks)
    WHERE rn = 1
), bank_slots AS (
    SELECT l.contact_id,
b1.iban AS iban_1, b1.bic AS bic_1, b1.holder AS holder_1, b1.city AS city_1,
b2.iban AS iban_2, b2.bic AS bic_2, b2.holder AS holder_2, b2.city AS city_2,
b3.iban AS iban_3, b3.bic AS bic_3, b3.holder AS holder_3, b3.city AS city_3,
b4.iban AS iban_4, b4.bic AS bic_4, b4.holder AS holder_4, b4.city AS city_4,
b5.iban AS iban_5, b5.bic AS bic_5, b5.holder AS holder_5, b5.city AS city_5
    FROM latest l
    LEFT JOIN slotted b1 ON b1.contact_id = l.contact_id AND b1.slot = 1
    LEFT JOIN slotted b2 ON b2.contact_id = l.contact_id AND b2.slot = 2
    LEFT JOIN slotted b3 ON b3.contact_id = l.contact_id AND b3.slot = 3
    LEFT JOIN slotted b4 ON b4.contact_id = l.contact_id AND b4.slot = 4
    LEFT JOIN slotted b5 ON b5.contact_id = l.contact_id AND b5.slot = 5
)
SELECT CASE WHEN contains(lower(l.cod), 'tgn') THEN 'org' ELSE 'person' END AS contact_type,
       count(*) AS n_contacts,
       count(*) FILTER (WHERE len(ph.vals) > 0) AS with_phone,
       count(*) FILTER (WHERE len(em.vals) > 0) AS with_email,
       count(*) FILTER (WHERE coalesce(b.iban_1 <> '', false) OR coalesce(b.iban_2 <> '', false) OR coalesce(b.iban_3 <> '', false) OR coalesce(b.iban_4 <> '', false) OR coalesce(b.iban_5 <> '', false)) AS with_bank
FROM latest l
JOIN packed_phone ph ON ph.contact_id = l.contact_id
JOIN packed_email em ON em.contact_id = l.contact_id
JOIN bank_slots b ON b.contact_id = l.contact_id
GROUP BY 1
