SELECT operating_unit, status_final, count(*) AS n_rows, coalesce(sum(op_current), 0) AS op_current
FROM {{plan_status_tracker}} t GROUP BY ALL
