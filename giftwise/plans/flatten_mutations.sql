-- One transaction row per bank statement line.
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
)
SELECT * FROM flat
