WITH h AS (
  SELECT contract_piid AS document_number, subaward_number, max(subaward_amount) AS history_amount
  FROM subaward_history WHERE contract_piid IS NOT NULL AND subaward_number IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT document_number, subaward_number, max(subaward_amount) AS current_amount
  FROM subaward_current WHERE document_number IS NOT NULL AND subaward_number IS NOT NULL GROUP BY 1, 2
)
SELECT h.document_number, h.subaward_number, h.history_amount, c.current_amount,
       c.current_amount - h.history_amount AS change
FROM h JOIN c USING (document_number, subaward_number)
WHERE h.history_amount IS DISTINCT FROM c.current_amount
