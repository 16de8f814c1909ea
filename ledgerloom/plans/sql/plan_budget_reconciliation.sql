WITH cop AS (
  SELECT mechanism_id, sum(total_planned_funding) AS cop_funding FROM budget_lines
  WHERE planning_cycle = '2022 COP' AND mechanism_id IS NOT NULL GROUP BY mechanism_id
), cur AS (
  SELECT amount,
         CASE WHEN regexp_full_match(trim(im_number), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN trunc(TRY_CAST(trim(im_number) AS DOUBLE)) END AS v
  FROM plan_lines
  WHERE version = 'current' AND operating_unit IS NOT NULL
    AND operating_unit <> 'Office of U.S. Foreign Assistance Resources'
), op AS (
  SELECT CAST(v AS BIGINT) AS mechanism_id, sum(amount) AS op_current FROM cur
  WHERE v BETWEEN -2147483647 AND 2147483647 GROUP BY 1
)
SELECT coalesce(cop.mechanism_id, op.mechanism_id) AS mechanism_id, cop.cop_funding, op.op_current,
       op.op_current - cop.cop_funding AS difference
FROM cop FULL OUTER JOIN op ON cop.mechanism_id = op.mechanism_id
