WITH money AS (
  SELECT vendor_name AS name, obligated_amount AS obligated, 0 AS received, 0 AS passed_on
  FROM (SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations)
  UNION ALL SELECT subawardee_name, 0, subaward_amount, 0 FROM (SELECT DISTINCT * FROM subaward_current)
  UNION ALL SELECT vendor_name, 0, 0, subaward_amount FROM (SELECT DISTINCT * FROM subaward_current)
), named AS (
  SELECT lower(nullif(nullif(trim(name, E' \t\r\n'), ''), 'NA')) AS organization, obligated, received, passed_on FROM money
)
SELECT organization, coalesce(sum(obligated), 0) AS obligated, coalesce(sum(received), 0) AS received, coalesce(sum(passed_on), 0) AS passed_on,
       round(coalesce(sum(obligated), 0) + coalesce(sum(received), 0) - coalesce(sum(passed_on), 0), 2) AS net_funding
FROM named GROUP BY organization
