-- Signing date and next collection date of each active pledge.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT a.contact_id, a.period, CASE WHEN a.signed = DATE '1970-01-01' THEN DATE '2009-11-01' ELSE a.signed END AS DtOfSgntr, CASE WHEN regexp_full_match(substring(a.period, 1, 4), '[0-9]{4}')
            THEN CAST(try_strptime('20' || substring(a.period, 1, 4) || '26', '%Y%m%d') AS DATE) END AS next_sched_contribution_date FROM active a
