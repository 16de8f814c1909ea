WITH pairs AS (SELECT DISTINCT award_number, vendor_name FROM award_register),
multi AS (SELECT award_number, count(*) AS n_vendors FROM pairs GROUP BY award_number HAVING count(*) > 1),
f AS ({{plan_status_flagged}})
SELECT m.award_number, m.n_vendors,
       (SELECT count(*) FROM f WHERE f.award_number = m.award_number
          AND f.tbd_flag = 'Award Number not blank, marked as TBD') AS n_plan_rows
FROM multi m
