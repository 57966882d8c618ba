-- Up to five bank accounts per contact in their slot positions.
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
banks AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, volgnummer AS slot,
           split_part(sleutelwrd, ' ', 1) AS iban, split_part(sleutelwrd, ' ', 18) AS bic,
           rtrim(split_part(informatie, ';', 1)) AS holder, split_part(informatie, ';', 2) AS city
    FROM relation_keys
    WHERE lower(rtrim(sleutelcd)) = 'ib' AND generiek = 0
      AND regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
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
SELECT * FROM bank_slots
