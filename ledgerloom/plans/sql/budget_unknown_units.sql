SELECT operating_unit, count(*) AS n_lines, sum(total_planned_funding) AS planned_funding
FROM budget_lines b
WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
  AND NOT EXISTS (SELECT 1 FROM operating_units u WHERE u.operating_unit IS NOT DISTINCT FROM b.operating_unit)
GROUP BY operating_unit
