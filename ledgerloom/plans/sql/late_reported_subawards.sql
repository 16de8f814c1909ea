WITH cutoff AS (SELECT max(subaward_action_date) AS d FROM subaward_history)
SELECT DISTINCT c.document_number, c.subaward_number, c.subaward_action_date, c.subaward_amount,
       CAST(cutoff.d - c.subaward_action_date AS INTEGER) AS days_late
FROM subaward_current c, cutoff
WHERE c.subaward_action_date IS NOT NULL AND c.subaward_action_date <= cutoff.d
  AND NOT EXISTS (SELECT 1 FROM subaward_history h WHERE h.contract_piid IS NOT DISTINCT FROM c.document_number
                  AND h.subaward_number IS NOT DISTINCT FROM c.subaward_number)
