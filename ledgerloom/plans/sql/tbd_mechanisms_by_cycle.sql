SELECT planning_cycle,
       count(DISTINCT mechanism_id) + max(CASE WHEN mechanism_id IS NULL THEN 1 ELSE 0 END) AS n
FROM {{mechanism_rollup}} r
WHERE tbd_flag AND planning_cycle IS NOT NULL AND planning_cycle <> '2021 COP' AND total_planned_funding > 0
  AND funding_agency LIKE '%USAID%'
GROUP BY planning_cycle
