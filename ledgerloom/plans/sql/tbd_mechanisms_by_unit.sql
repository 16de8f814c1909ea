WITH e AS (SELECT * FROM {{plan_status_enriched}} x WHERE tbd_flag IS NOT NULL),
c AS (
  SELECT operating_unit,
         count(DISTINCT im_number) FILTER (WHERE tbd_flag = 'TBD') AS tbd_award,
         count(DISTINCT im_number) FILTER (WHERE tbd_flag = 'Award Number not blank, marked as TBD') AS tbd_status
  FROM e GROUP BY operating_unit
), d AS (
  SELECT operating_unit, sum(op_current) AS op_current_tbd
  FROM (SELECT DISTINCT operating_unit, im_number, account, spsd_area, award_number, op_current FROM e) GROUP BY operating_unit
)
SELECT c.operating_unit, c.tbd_award, c.tbd_status, d.op_current_tbd FROM c JOIN d USING (operating_unit)
