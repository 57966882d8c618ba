-- One row per journal line and failed format check.
SELECT boekstuk, boekdatum, relatienr, 'account' AS reason, rekening AS value FROM journal_lines
WHERE rekening IS NULL OR NOT regexp_full_match(rekening, '[0-9]{4}')
UNION ALL
SELECT boekstuk, boekdatum, relatienr, 'side', deb_cred FROM journal_lines
WHERE deb_cred IS NULL OR deb_cred NOT IN ('D', 'C')
UNION ALL
SELECT boekstuk, boekdatum, relatienr, 'currency', currency FROM journal_lines
WHERE currency IS NOT NULL AND currency <> '' AND NOT regexp_full_match(currency, '[A-Z]{3}')
UNION ALL
SELECT boekstuk, boekdatum, relatienr, 'time', tijd FROM journal_lines
WHERE tijd IS NOT NULL AND tijd <> '' AND NOT regexp_full_match(tijd, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT boekstuk, boekdatum, relatienr, 'contact', relatienr FROM journal_lines
WHERE relatienr IS NOT NULL AND relatienr <> '' AND NOT regexp_full_match(relatienr, '[0-9]+')
