-- Contribution contact per journal line, with the two default contacts.
SELECT relatienr,
    CASE WHEN relatienr = '0000001' THEN 2
         WHEN relatienr IS NULL OR relatienr = '' THEN 1
         WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT)
         ELSE NULL END AS contribution_contact_id
FROM journal_lines
