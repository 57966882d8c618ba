-- CRM phone rows with every plain phone primary.
WITH parsed AS (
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
)
SELECT contact_id, slot, phone,
       CASE WHEN lower(rtrim(codebalk)) = 'mob' THEN 2 ELSE 1 END AS phone_type_id,
       CASE WHEN lower(rtrim(codebalk)) = 'mob' THEN 0 ELSE 1 END AS is_primary
FROM parsed WHERE key_type = 'TN'
