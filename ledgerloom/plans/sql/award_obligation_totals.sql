WITH lines AS (
  SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations WHERE document_number IS NOT NULL
)
SELECT document_number, original_fy, count(*) AS n_lines, sum(obligated_amount) AS obligated
FROM lines GROUP BY ALL
