-- Account holder of each active pledge's IBAN.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT a.contact_id, a.iban, (SELECT rtrim(split_part(k.informatie, ';', 1)) FROM relation_keys k
         WHERE lower(rtrim(substring(k.sleutelwrd, 1, 18))) = lower(rtrim(a.iban))
         ORDER BY CASE WHEN lower(rtrim(k.relatienr)) = lower(rtrim(a.relatienr)) THEN 0 ELSE 1 END,
                  k.relatienr NULLS FIRST, k.volgnummer NULLS FIRST, k.informatie NULLS FIRST
         LIMIT 1) AS account_holder FROM active a
