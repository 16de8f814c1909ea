WITH s AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM subaward_current)),
r AS (SELECT * FROM award_reference_runs QUALIFY row_number() OVER (PARTITION BY run_date, document_number ORDER BY row_no) = 1),
dated AS (
  SELECT s.id, s.subaward_action_date AS day, s.subaward_amount, r.gh_office, r.multiple_gh_offices
  FROM s LEFT JOIN r ON r.document_number = s.document_number
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY coalesce(r.run_date <= s.subaward_action_date, false) DESC,
    CASE WHEN r.run_date <= s.subaward_action_date THEN -epoch(r.run_date) ELSE epoch(r.run_date) END) = 1
)
SELECT CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year, gh_office, multiple_gh_offices,
       count(*) AS n_subawards, coalesce(sum(subaward_amount), 0) AS subaward_amount
FROM dated GROUP BY ALL
