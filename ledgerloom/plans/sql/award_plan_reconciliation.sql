WITH p AS (
  SELECT award_number, sum(op_current) AS op_current FROM {{plan_versions}} v
  WHERE award_number IS NOT NULL AND award_number <> 'To be Determined' AND award_number NOT LIKE '%TBD%'
  GROUP BY award_number
), lines AS (
  SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations WHERE document_number IS NOT NULL
), o AS (SELECT document_number AS award_number, sum(obligated_amount) AS obligated FROM lines GROUP BY 1)
SELECT coalesce(p.award_number, o.award_number) AS award_number, p.award_number IS NOT NULL AS in_plan,
       o.award_number IS NOT NULL AS in_obligations, p.op_current, o.obligated
FROM p FULL OUTER JOIN o ON p.award_number = o.award_number
