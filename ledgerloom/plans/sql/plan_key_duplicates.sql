SELECT version, operating_unit, spsd_area, account, usaid_bureau, im_number, implementing_mechanism, award_number,
       prime_partner, metrics, count(*) AS n
FROM plan_lines
WHERE operating_unit IS NOT NULL AND operating_unit <> 'Office of U.S. Foreign Assistance Resources'
GROUP BY ALL HAVING count(*) > 1
