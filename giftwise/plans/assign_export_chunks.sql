-- Batch sizes of the export in batches of 20,000 rows.
WITH export AS (
WITH income AS (
    SELECT * FROM journal_lines
    WHERE starts_with(rekening, '8')
      AND lower(rtrim(dagboek)) <> 'memo'
      AND NOT (lower(rtrim(dagboek)) = 'kas' AND lower(rtrim(deb_cred)) = 'd')
      AND (lower(rtrim(dagboek)) <> 'inkoop'
           OR ((contains(lower(omschrijv), 'teveel') OR contains(lower(omschrijv), 'corr.')
                OR contains(lower(omschrijv), 'coll.') OR contains(lower(omschrijv), 'corri')
                OR contains(lower(omschrijv), 'ontv.') OR contains(lower(omschrijv), 'erug')
                OR contains(lower(omschrijv), 'voetjes') OR contains(lower(omschrijv), 'gift bri')
                OR contains(lower(omschrijv), 'overgem.') OR contains(lower(omschrijv), 'onvoldoende')
                OR contains(lower(omschrijv), 'acceptgiro') OR contains(lower(omschrijv), 'dubbele')
                OR contains(lower(omschrijv), 'machtiging') OR contains(lower(omschrijv), 'groep 2x'))
               AND NOT (contains(lower(omschrijv), 'tbv') OR contains(lower(omschrijv), 't.b.v.')
                        OR contains(lower(omschrijv), 'saldo ontv. giften') OR contains(lower(omschrijv), 'l voor e'))))
), derived AS (
    SELECT *,
        CASE WHEN dagboek = 'POSTBK' AND betaalwyze = 'P' AND starts_with(bankcode, 'G01010') THEN 'SEPA DD One-off Transaction'
             WHEN dagboek IN ('POSTBK', 'ABN-AM', 'INKOOP') THEN 'Bank'
             WHEN dagboek = 'KAS' THEN 'Kas'
             ELSE dagboek END AS pi,
        CASE WHEN deb_cred = 'D' AND regexp_full_match(currency, '[A-Z]{3}') THEN -bedrag ELSE bedrag END AS amt,
        CASE WHEN relatienr = '0000001' THEN 2
             WHEN relatienr IS NULL OR relatienr = '' THEN 1
             WHEN regexp_full_match(relatienr, '[0-9]+') THEN TRY_CAST(relatienr AS BIGINT)
             ELSE NULL END AS ccid,
        CASE WHEN TRY_CAST(rekening AS INTEGER) BETWEEN 8010 AND 8079 AND regexp_full_match(rekening, '[0-9]{4}') THEN '8100'
             WHEN rekening IN ('8116', '8117', '8120', '8420', '8440', '8540', '8590', '8700') THEN '8100'
             WHEN rekening = '8081' THEN '8080'
             WHEN rekening IN ('8092', '8111', '8112', '8113', '8114', '8115') THEN '8090'
             ELSE rekening END AS acct
    FROM income
), labelled AS (
    SELECT d.*, coalesce((SELECT min(v.new) FROM value_maps v WHERE v.map_name = 'fund' AND v.old = d.acct), d.acct) AS ft
    FROM derived d
)
SELECT replace(pi, ',', ';') AS payment_instrument, boekdatum AS receive_date, replace(boekstuk, ',', ';') AS boekstuk,
       replace(ft, ',', ';') AS financial_type, replace(kostenpl, ',', ';') AS kostenpl, replace(deb_cred, ',', ';') AS deb_cred,
       replace(currency, ',', ';') AS currency, amt AS total_amount, bedragvv, replace(omschrijv, ',', ';') AS note,
       replace(document, ',', ';') AS document, replace(doc_regel, ',', ';') AS doc_regel, replace(periode, ',', ';') AS periode,
       replace(subadmin, ',', ';') AS subadmin, replace(verwerkt, ',', ';') AS verwerkt, replace(autoboek, ',', ';') AS autoboek,
       doc_totaal, tot_deb, tot_cre, replace(opc, ',', ';') AS opc, bdat, mutd, replace(tijd, ',', ';') AS tijd,
       ccid AS contribution_contact_id, replace(project, ',', ';') AS project, replace(aant_dr, ',', ';') AS aant_dr,
       replace(fondsboek, ',', ';') AS fondsboek, replace(banknummer, ',', ';') AS banknummer, replace(bankinfo, ',', ';') AS bankinfo,
       replace(factuurgrp, ',', ';') AS factuurgrp, replace(bewerking, ',', ';') AS bewerking, replace(betaalwyze, ',', ';') AS betaalwyze,
       replace(bankcode, ',', ';') AS bankcode, replace(storno, ',', ';') AS storno
FROM labelled
)
SELECT CAST(chunk AS INTEGER) AS chunk, count(*) AS n_rows FROM (
  SELECT (row_number() OVER () - 1) // 20000 AS chunk FROM export) GROUP BY chunk
