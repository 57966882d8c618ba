-- Legacy contact rows that cannot be migrated, with the reason.
SELECT relatienr,
       CASE WHEN relatienr IS NULL OR trim(relatienr) = '' THEN 'blank'
            WHEN NOT regexp_full_match(trim(relatienr), '[0-9]+') THEN 'not_numeric'
            ELSE 'out_of_range' END AS reason,
       na1, bdat
FROM relations
WHERE NOT coalesce(regexp_full_match(trim(relatienr), '[0-9]+')
                   AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000, false)
