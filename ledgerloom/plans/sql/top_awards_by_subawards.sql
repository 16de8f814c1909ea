WITH a AS (
  SELECT document_number, count(DISTINCT subaward_number) AS n_subawards, sum(subaward_amount) AS total_amount
  FROM (SELECT DISTINCT * FROM subaward_current) WHERE document_number IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_subawards DESC, document_number) AS INTEGER) AS rank, document_number,
       n_subawards, total_amount
FROM a ORDER BY n_subawards DESC, document_number LIMIT 20
