WITH lines AS (
  SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations WHERE document_number IS NOT NULL
), totals AS (
  SELECT document_number, sum(obligated_amount) AS obligated FROM lines GROUP BY document_number
), firsts AS (
  SELECT DISTINCT ON (document_number) document_number, managing_organization
  FROM obligations WHERE document_number IS NOT NULL
  ORDER BY document_number, CASE extract WHEN 'HL' THEN 0 WHEN 'GH' THEN 1 ELSE 2 END, row_no
)
SELECT t.document_number, f.managing_organization, t.obligated
FROM totals t JOIN firsts f USING (document_number)
WHERE t.document_number NOT IN (SELECT contract_piid FROM subaward_history WHERE contract_piid IS NOT NULL)
  AND t.document_number NOT IN (SELECT document_number FROM subaward_current WHERE document_number IS NOT NULL)
