-- Payment instrument per journal line, first matching rule wins.
SELECT boekstuk, dagboek,
    CASE WHEN dagboek = 'POSTBK' AND betaalwyze = 'P' AND starts_with(bankcode, 'G01010') THEN 'SEPA DD One-off Transaction'
         WHEN dagboek IN ('POSTBK', 'ABN-AM', 'INKOOP') THEN 'Bank'
         WHEN dagboek = 'KAS' THEN 'Kas'
         ELSE dagboek END AS payment_instrument
FROM journal_lines
