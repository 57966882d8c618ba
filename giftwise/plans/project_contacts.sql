-- Origin, type, address owner and identity key per selected contact.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT contact_id, 'legacy' AS origin, 'person' AS contact_type, CAST(NULL AS BIGINT) AS address_owner,
       concat_ws('/', tit, na2, hisn, na1) AS identity_key
FROM selected
