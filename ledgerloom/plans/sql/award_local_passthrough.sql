WITH o AS (
  SELECT document_number, sum(obligated_amount) AS amount
  FROM (SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations) GROUP BY 1
), s AS (
  SELECT document_number, sum(subaward_amount) AS amount, sum(subaward_amount) FILTER (subawardee_country_name = subaward_pop_country_name) AS local_amount
  FROM (SELECT DISTINCT * FROM subaward_current) GROUP BY 1
), both_sides AS (
  SELECT coalesce(o.document_number, s.document_number) AS document_number, coalesce(o.amount, 0) AS obligated,
         coalesce(s.amount, 0) AS subawarded, coalesce(s.local_amount, 0) AS local_subawarded
  FROM o FULL JOIN s ON o.document_number = s.document_number
)
SELECT *, CASE WHEN obligated <> 0 THEN subawarded / obligated END AS passed_share, CASE WHEN obligated <> 0 THEN local_subawarded / obligated END AS local_share
FROM both_sides WHERE document_number IS NOT NULL
