-- Contact ids that occur on more than one row.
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
),
all_rows AS (
    SELECT contact_id, relatienr, tit, na2, hisn, na1, voornaam, tav, inforegel, ad1, huisnr, pos, pla, lan, cod, bdat, mutd, opc, false AS seed FROM selected
    UNION ALL
    SELECT contact_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM seeds
)
SELECT contact_id, sum(c) AS n_rows, count(*) AS n_distinct
FROM (SELECT contact_id, relatienr, tit, na2, hisn, na1, voornaam, tav, inforegel, ad1, huisnr, pos, pla, lan, cod, bdat, mutd, opc, seed, count(*) AS c FROM all_rows GROUP BY ALL)
GROUP BY contact_id HAVING sum(c) >= 2
