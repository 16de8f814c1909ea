SELECT document_number, count(DISTINCT subaward_number) AS n_subawards, count(DISTINCT subawardee_name) AS n_subawardees,
       sum(subaward_amount) AS total_amount, min(subaward_action_date) AS first_action_date,
       max(subaward_action_date) AS last_action_date
FROM (SELECT DISTINCT * FROM subaward_current) GROUP BY document_number
