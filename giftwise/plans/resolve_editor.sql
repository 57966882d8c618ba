-- CRM contact id of each contact's legacy editor.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT s.contact_id,
       coalesce((SELECT min(e.contact_id) FROM editors e WHERE lower(rtrim(e.opc)) = lower(rtrim(s.opc)) AND s.opc <> ''), 1) AS editor_id
FROM selected s
