-- Debit lines in a named three-letter currency count negative.
SELECT boekstuk, deb_cred, currency, bedrag,
    CASE WHEN deb_cred = 'D' AND regexp_full_match(currency, '[A-Z]{3}') THEN -bedrag ELSE bedrag END AS total_amount
FROM journal_lines
