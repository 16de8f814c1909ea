WITH queue AS (
  SELECT document_number, subaward_number, subawardee_name, subawardee_country_name, subaward_pop_country_name, count(*) AS n_queue_rows
  FROM subaward_current c
  WHERE managing_organization LIKE '%GH/%' AND multiple_gh_offices
    AND NOT EXISTS (
      SELECT 1 FROM subaward_history h
      WHERE h.subaward_number IS NOT DISTINCT FROM c.subaward_number AND h.subawardee_name IS NOT DISTINCT FROM c.subawardee_name
        AND h.subawardee_country_name IS NOT DISTINCT FROM c.subawardee_country_name
        AND h.subaward_pop_country_name IS NOT DISTINCT FROM c.subaward_pop_country_name)
  GROUP BY ALL
)
SELECT q.* FROM queue q
WHERE EXISTS (
  SELECT 1 FROM subaward_history h
  WHERE h.contract_piid = q.document_number
    AND lower(trim(h.subaward_number, E' \t\r\n')) IS NOT DISTINCT FROM lower(trim(q.subaward_number, E' \t\r\n'))
    AND lower(trim(h.subawardee_name, E' \t\r\n')) IS NOT DISTINCT FROM lower(trim(q.subawardee_name, E' \t\r\n'))
    AND coalesce(lower(trim(h.subawardee_country_name, E' \t\r\n')) = lower(trim(q.subawardee_country_name, E' \t\r\n')), true)
    AND coalesce(lower(trim(h.subaward_pop_country_name, E' \t\r\n')) = lower(trim(q.subaward_pop_country_name, E' \t\r\n')), true))
