-- Statements imported more than once, keeping the first import.
WITH x AS (SELECT 1)
SELECT min(mutation_id) AS kept_id, count(*) AS n_imports,
       list_sort(list(mutation_id))[2:] AS dropped_ids
FROM bank_mutations
GROUP BY Soort, Datum, Omschrijving, MutatieRegels
