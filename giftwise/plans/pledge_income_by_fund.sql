-- Expected yearly income from active pledges per fund label.
WITH active AS (
    SELECT CASE WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT) END AS contact_id,
           p07 AS frequency_interval, p08 AS amount, p04 AS start_date, banknummer AS iban, omschrijv AS note,
           p01n AS account, tekendatum AS signed, vervalper AS period, relatienr
    FROM policies
    WHERE verwijderd = 0 AND vervalper IS NOT NULL AND vervalper <> ''
)
SELECT financial_type_id, count(*) AS n_pledges, CAST(sum(round(amount * 12 / frequency_interval, 2)) AS DECIMAL(28,2)) AS yearly_amount
FROM (SELECT a.*, coalesce((SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = CAST(a.account AS VARCHAR)),
                (SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = '8100')) AS financial_type_id FROM active a WHERE a.frequency_interval > 0)
GROUP BY financial_type_id
