-- Country name of each selected contact from code table 002.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT s.contact_id, (SELECT min(split_part(c.omschrijv, '  ', 1)) FROM code_rows c
         WHERE lower(rtrim(c.tabelnr)) = '002' AND lower(rtrim(c.waarde)) = lower(rtrim(s.lan)) AND s.lan <> '') AS country_name FROM selected s
