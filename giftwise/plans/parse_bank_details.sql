-- Parsed bank-account key rows of in-range contacts.
WITH banks AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, volgnummer AS slot,
           split_part(sleutelwrd, ' ', 1) AS iban, split_part(sleutelwrd, ' ', 18) AS bic,
           rtrim(split_part(informatie, ';', 1)) AS holder, split_part(informatie, ';', 2) AS city
    FROM relation_keys
    WHERE lower(rtrim(sleutelcd)) = 'ib' AND generiek = 0
      AND regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT * FROM banks
