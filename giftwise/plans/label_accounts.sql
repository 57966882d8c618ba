-- Fund label of the consolidated account, or the account itself when it has none.
WITH c AS (
    SELECT rekening,
        CASE WHEN regexp_full_match(rekening, '80[1-7][0-9]') THEN '8100'
             WHEN rekening IN ('8116', '8117', '8120', '8420', '8440', '8540', '8590', '8700') THEN '8100'
             WHEN rekening = '8081' THEN '8080'
             WHEN rekening IN ('8092', '8111', '8112', '8113', '8114', '8115') THEN '8090'
             ELSE rekening END AS account
    FROM journal_lines
)
SELECT c.rekening, coalesce(m.new, c.account) AS financial_type
FROM c LEFT JOIN (SELECT old, min(new) AS new FROM value_maps WHERE map_name = 'fund' GROUP BY old) m ON m.old = c.account
