SELECT operating_unit, spsd_area,
       coalesce(sum(amount) FILTER (WHERE version = 'current'), 0) AS op_current,
       coalesce(sum(amount) FILTER (WHERE version = 'approved'), 0) AS op_approved,
       coalesce(sum(amount) FILTER (WHERE version = 'current'), 0)
         - coalesce(sum(amount) FILTER (WHERE version = 'approved'), 0) AS variance
FROM plan_lines
WHERE operating_unit IS NOT NULL AND operating_unit <> 'Office of U.S. Foreign Assistance Resources'
  AND version IN ('current', 'approved')
GROUP BY ALL
