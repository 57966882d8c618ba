-- Income journal lines: income accounts, no memo or cash debits, purchases only as refunds or corrections.
SELECT dagboek, boekdatum, rekening, deb_cred, currency, bedrag, omschrijv, relatienr, bankinfo, betaalwyze, bankcode, boekstuk
FROM journal_lines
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
