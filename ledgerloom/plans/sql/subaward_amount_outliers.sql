WITH t AS (
  SELECT DISTINCT document_number, subaward_number, subaward_amount FROM subaward_current
  WHERE document_number IS NOT NULL AND subaward_amount IS NOT NULL
), q AS (
  SELECT document_number, quantile_cont(subaward_amount, 0.25) AS q1, quantile_cont(subaward_amount, 0.75) AS q3
  FROM t GROUP BY 1 HAVING count(*) >= 8
)
SELECT t.document_number, t.subaward_number, t.subaward_amount, q.q1, q.q3
FROM t JOIN q USING (document_number)
WHERE t.subaward_amount > q.q3 + 3 * (q.q3 - q.q1) OR t.subaward_amount < q.q1 - 3 * (q.q3 - q.q1)
