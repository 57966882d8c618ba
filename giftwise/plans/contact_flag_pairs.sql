WITH ids AS (
    SELECT *, try_cast(trim(relatienr) AS BIGINT) AS contact_id
    FROM relations WHERE regexp_full_match(trim(relatienr), '[0-9]+')
), latest AS (
    SELECT contact_id, upper(coalesce(cod, '')) AS cod
    FROM ids WHERE contact_id BETWEEN 35 AND 100000000
    QUALIFY row_number() OVER (
        PARTITION BY contact_id
        ORDER BY mutd DESC NULLS LAST, relatienr NULLS FIRST, tit NULLS FIRST, na2 NULLS FIRST, hisn NULLS FIRST, na1 NULLS FIRST,
                 voornaam NULLS FIRST, tav NULLS FIRST, inforegel NULLS FIRST, ad1 NULLS FIRST, huisnr NULLS FIRST, pos NULLS FIRST,
                 pla NULLS FIRST, lan NULLS FIRST, cod NULLS FIRST) = 1
), flags AS (
    SELECT unnest(['SYH', 'SYM', 'SY1', 'SSE', 'SYE', 'OPA', 'TGN', 'KDI', 'KOR', 'WAKORD', 'K05', 'K08', 'K09', 'K12', 'K13', 'K14', 'K15', 'K22']) AS flag
)
SELECT a.flag AS flag_a, b.flag AS flag_b,
       (SELECT count(*) FROM latest WHERE contains(cod, a.flag) AND contains(cod, b.flag)) AS n_contacts
FROM flags a JOIN flags b ON a.flag < b.flag
