SELECT operating_unit, planning_cycle, funding_agency, count(*) AS n_lines,
       count(*) FILTER (WHERE total_planned_funding IS NULL) AS n_missing,
       coalesce(sum(total_planned_funding), 0) AS planned_funding,
       coalesce(sum(applied_pipeline_amount), 0) AS pipeline
FROM budget_lines
WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
GROUP BY ALL
