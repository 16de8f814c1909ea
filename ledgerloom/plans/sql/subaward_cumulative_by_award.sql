WITH t AS (SELECT DISTINCT document_number, subaward_number, subaward_action_date, subaward_amount FROM subaward_current)
SELECT document_number, subaward_number, subaward_action_date, subaward_amount,
       row_number() OVER w AS position,
       sum(coalesce(subaward_amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM t
WINDOW w AS (PARTITION BY document_number ORDER BY subaward_action_date NULLS LAST, subaward_number NULLS LAST,
             subaward_amount NULLS LAST)
