-- Legacy contacts plus the editor contacts.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
),
seeds AS (
    SELECT contact_id, voornaam, hisn, na1 FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY opc) AS rn FROM editors)
    WHERE rn = 1
)
SELECT contact_id, voornaam, hisn, na1, false AS is_seed FROM selected
UNION ALL
SELECT contact_id, voornaam, hisn, na1, true FROM seeds
