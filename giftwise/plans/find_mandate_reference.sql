-- Bank mandate reference of each active pledge from the journal.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT a.contact_id, a.account, coalesce((SELECT r FROM (
        SELECT j.boekdatum AS d, CASE WHEN length(j.bankinfo) >= 16 THEN right(j.bankinfo, 16) ELSE '' END AS r
        FROM journal_lines j
        WHERE lower(rtrim(j.relatienr)) = lower(rtrim(a.relatienr))
          AND length(j.bankinfo) >= 15
          AND substring(j.bankinfo, length(j.bankinfo) - 14, 4) = CAST(a.account AS VARCHAR)
        ORDER BY d NULLS FIRST, r NULLS FIRST LIMIT 1)), '') AS MndtId FROM active a
