WITH u AS (
  SELECT document_number AS contract_piid, subaward_number, subaward_amount, subaward_action_date, subawardee_name,
         subawardee_country_name, subaward_pop_country_name, subaward_description, 'current' AS source, 0 AS rk
  FROM subaward_current
  UNION ALL
  SELECT contract_piid, subaward_number, subaward_amount, subaward_action_date, subawardee_name,
         subawardee_country_name, subaward_pop_country_name, subaward_description, 'history', 1
  FROM subaward_history
)
SELECT DISTINCT ON (contract_piid, subaward_number) contract_piid, subaward_number, subaward_amount,
       subaward_action_date, subawardee_name, subawardee_country_name, subaward_pop_country_name,
       subaward_description, source
FROM u
ORDER BY contract_piid, subaward_number, rk, subaward_action_date DESC NULLS LAST, subaward_amount DESC NULLS LAST,
         subawardee_name NULLS LAST, subawardee_country_name NULLS LAST, subaward_pop_country_name NULLS LAST,
         subaward_description NULLS LAST
