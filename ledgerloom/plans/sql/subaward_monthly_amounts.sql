SELECT CAST(date_trunc('month', subaward_action_date) AS DATE) AS month, managing_organization, count(*) AS n_rows,
       coalesce(sum(subaward_amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM subaward_current) WHERE subaward_action_date IS NOT NULL GROUP BY ALL
