-- Undeleted pledges with a next collection period.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT * EXCLUDE (relatienr) FROM active
