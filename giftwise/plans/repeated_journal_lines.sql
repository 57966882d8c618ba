-- Journal lines that occur more than once with identical content.
SELECT boekstuk, boekdatum, rekening, relatienr, bedrag, count(*) AS n_copies
FROM journal_lines
GROUP BY dagboek, boekdatum, boekstuk, rekening, kostenpl, deb_cred, currency, bedrag, bedragvv, omschrijv, document, doc_regel, periode, subadmin, verwerkt, autoboek, doc_totaal, tot_deb, tot_cre, opc, bdat, mutd, tijd, relatienr, project, aant_dr, fondsboek, banknummer, bankinfo, factuurgrp, bewerking, betaalwyze, bankcode, storno
HAVING count(*) >= 2
