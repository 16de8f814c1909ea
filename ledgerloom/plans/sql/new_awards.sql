WITH g AS (
  SELECT cor_aor_name, managing_organization, document_number, obligation_header_description, vendor_name,
         CASE WHEN count(original_fy) = count(*) THEN max(original_fy) END AS latest_obligation_fy
  FROM subaward_current WHERE managing_organization LIKE '%GH/%' GROUP BY ALL
)
SELECT g.*, strftime(current_date, '%Y-%m-%d') AS date_added
FROM g WHERE NOT EXISTS (SELECT 1 FROM subaward_history h WHERE h.contract_piid IS NOT DISTINCT FROM g.document_number)
