-- Addresses blanked for contacts that must not receive mail there.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id,
       CASE WHEN contains(lower(cod), 'opa') THEN '' ELSE CASE WHEN huisnr IS NULL THEN ad1
         WHEN regexp_full_match(huisnr, '[0-9]*') THEN concat_ws(' ', ad1, huisnr)
         ELSE concat_ws(' ', ad1, regexp_extract(huisnr, '^[0-9]*'),
                        trim(trim(regexp_extract(huisnr, '(?s)^[0-9]*(.*)$', 1), '/'), '-')) END END AS address_line,
       CASE WHEN contains(lower(cod), 'opa') THEN '' ELSE ad1 END AS street,
       CASE WHEN contains(lower(cod), 'opa') THEN '' ELSE huisnr END AS house_number,
       CASE WHEN contains(lower(cod), 'opa') THEN '' ELSE pos END AS postcode,
       CASE WHEN contains(lower(cod), 'opa') THEN '' ELSE pla END AS city,
       lan AS country
FROM selected
