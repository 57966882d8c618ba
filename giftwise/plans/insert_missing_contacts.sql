-- CRM contacts plus the legacy contacts it does not hold yet.
WITH selected AS (
    SELECT TRY_CAST(trim(relatienr) AS BIGINT) AS contact_id, *
    FROM relations
    WHERE regexp_full_match(trim(relatienr), '[0-9]+')
      AND TRY_CAST(trim(relatienr) AS BIGINT) BETWEEN 35 AND 100000000
)
SELECT id, contact_type, created_date, modified_date FROM crm_contacts
UNION ALL
SELECT contact_id, CASE WHEN bool_or(coalesce(contains(lower(cod), 'tgn'), false)) THEN 'Organization' ELSE 'Individual' END,
       CAST(NULL AS DATE), CAST(NULL AS DATE)
FROM selected WHERE contact_id NOT IN (SELECT id FROM crm_contacts WHERE id IS NOT NULL)
GROUP BY contact_id
