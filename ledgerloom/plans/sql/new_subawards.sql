SELECT c.cor_aor_name, c.managing_organization, c.document_number, c.obligation_header_description, c.vendor_name,
       c.subaward_number, c.subaward_amount, c.subaward_action_date, c.subawardee_name, c.subaward_description
FROM subaward_current c
WHERE c.managing_organization LIKE '%GH/%' AND c.multiple_gh_offices
  AND NOT EXISTS (
    SELECT 1 FROM subaward_history h
    WHERE h.subaward_number IS NOT DISTINCT FROM c.subaward_number
      AND h.subawardee_name IS NOT DISTINCT FROM c.subawardee_name
      AND h.subawardee_country_name IS NOT DISTINCT FROM c.subawardee_country_name
      AND h.subaward_pop_country_name IS NOT DISTINCT FROM c.subaward_pop_country_name)
