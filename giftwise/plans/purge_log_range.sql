-- Change-log rows outside the legacy id range.
SELECT * FROM crm_log WHERE entity_id IS NULL OR entity_id NOT BETWEEN 35 AND 100000000
