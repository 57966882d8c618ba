-- Fund label and financial type id of the purpose account.
WITH lines AS (
    SELECT m.mutation_id, CAST(g.i AS INTEGER) AS line_no, m.Soort, m.Datum, m.Omschrijving,
           m.MutatieRegels.cMutatieListRegel[g.i].BedragInvoer AS t,
           m.MutatieRegels.cMutatieListRegel[g.i].TegenrekeningCode AS purpose
    FROM bank_mutations m, LATERAL (SELECT unnest(generate_series(1, len(m.MutatieRegels.cMutatieListRegel))) AS i) g
    UNION ALL
    SELECT mutation_id, NULL, Soort, Datum, Omschrijving, NULL, NULL
    FROM bank_mutations
    WHERE MutatieRegels IS NULL OR MutatieRegels.cMutatieListRegel IS NULL OR len(MutatieRegels.cMutatieListRegel) = 0
), flat AS (
    SELECT mutation_id, line_no, Soort, Datum, Omschrijving, t AS amount_text, CASE WHEN regexp_full_match(t, '\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\s*')
            THEN TRY_CAST(CASE WHEN len(string_split(t, ',')) = 2 AND NOT contains(t, '.') THEN replace(t, ',', '.') ELSE t END AS DECIMAL(18,2)) END AS amount, purpose,
           5 AS payment_instrument_id
    FROM lines
),
tx AS (
    SELECT mutation_id, line_no,
           CASE WHEN Soort = 'GeldUitgegeven' THEN -amount ELSE amount END AS amount,
           CASE WHEN regexp_full_match(Datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
            THEN try_strptime(Datum, '%Y-%m-%dT%H:%M:%S') END AS booking_date, CASE WHEN regexp_full_match(Datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
            THEN try_strptime(Datum, '%Y-%m-%dT%H:%M:%S') END AS value_date,
           CASE WHEN ends_with(Omschrijving, ' NONREF') THEN left(Omschrijving, length(Omschrijving) - 7) ELSE Omschrijving END AS description,
           purpose
    FROM flat
)
SELECT mutation_id, line_no, purpose_label,
       CASE WHEN has_account THEN (SELECT TRY_CAST(min(v.new) AS BIGINT) FROM value_maps v WHERE v.map_name = 'fin_type' AND v.old = purpose_label) END AS financial_type_id
FROM (
    SELECT mutation_id, line_no, coalesce(regexp_matches(purpose, '8[0-9]{3}'), false) AS has_account,
           CASE WHEN coalesce(regexp_matches(purpose, '8[0-9]{3}'), false)
                THEN coalesce((SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = tx.purpose), purpose)
                ELSE purpose END AS purpose_label
    FROM tx)
