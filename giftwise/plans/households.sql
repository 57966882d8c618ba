-- Members per household head.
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
)
SELECT address_owner AS head_id, count(*) AS n_members, count(*) FILTER (WHERE head_count > 1) AS shared_heads
FROM links WHERE address_owner IS NOT NULL GROUP BY address_owner
