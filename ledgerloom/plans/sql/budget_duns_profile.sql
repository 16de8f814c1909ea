SELECT prime_partner_duns, count(*) AS n FROM budget_lines
WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
GROUP BY prime_partner_duns
