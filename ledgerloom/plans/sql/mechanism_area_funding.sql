SELECT mechanism_id, area, position, count(amount) AS n_lines,
       count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS n_positive, sum(amount) AS total_amount
FROM {{budget_area_long}} l GROUP BY ALL
