-- Standard country name by one lookup in the country map.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
),
decoded AS (SELECT s.contact_id, (SELECT min(split_part(c.omschrijv, '  ', 1)) FROM code_rows c
         WHERE lower(rtrim(c.tabelnr)) = '002' AND lower(rtrim(c.waarde)) = lower(rtrim(s.lan)) AND s.lan <> '') AS country_name FROM selected s)
SELECT d.contact_id, CASE WHEN EXISTS (SELECT 1 FROM value_maps v WHERE v.map_name = 'country' AND lower(rtrim(v.old)) = lower(rtrim(d.country_name)))
            THEN (SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'country' AND lower(rtrim(v.old)) = lower(rtrim(d.country_name)))
            ELSE d.country_name END AS country FROM decoded d
