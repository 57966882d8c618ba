-- The staged mandate table.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT coalesce((SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = CAST(a.account AS VARCHAR)),
                (SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = '8100')) AS financial_type_id, a.contact_id, a.frequency_interval, a.amount, a.start_date,
       CASE WHEN a.signed = DATE '1970-01-01' THEN DATE '2009-11-01' ELSE a.signed END AS DtOfSgntr, coalesce((SELECT r FROM (
        SELECT j.boekdatum AS d, CASE WHEN length(j.bankinfo) >= 16 THEN right(j.bankinfo, 16) ELSE '' END AS r
        FROM journal_lines j
        WHERE lower(rtrim(j.relatienr)) = lower(rtrim(a.relatienr))
          AND length(j.bankinfo) >= 15
          AND substring(j.bankinfo, length(j.bankinfo) - 14, 4) = CAST(a.account AS VARCHAR)
        ORDER BY d NULLS FIRST, r NULLS FIRST LIMIT 1)), '') AS MndtId, CASE WHEN regexp_full_match(substring(a.period, 1, 4), '[0-9]{4}')
            THEN CAST(try_strptime('20' || substring(a.period, 1, 4) || '26', '%Y%m%d') AS DATE) END AS next_sched_contribution_date,
       a.iban, (SELECT rtrim(split_part(k.informatie, ';', 1)) FROM relation_keys k
         WHERE lower(rtrim(substring(k.sleutelwrd, 1, 18))) = lower(rtrim(a.iban))
         ORDER BY CASE WHEN lower(rtrim(k.relatienr)) = lower(rtrim(a.relatienr)) THEN 0 ELSE 1 END,
                  k.relatienr NULLS FIRST, k.volgnummer NULLS FIRST, k.informatie NULLS FIRST
         LIMIT 1) AS account_holder, a.note
FROM active a
