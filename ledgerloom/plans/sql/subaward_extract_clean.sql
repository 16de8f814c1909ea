SELECT
  CASE WHEN regexp_replace(cor_aor_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(cor_aor_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS cor_aor_name,
  CASE WHEN regexp_replace(managing_organization, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(managing_organization, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS managing_organization,
  CASE WHEN regexp_replace(document_number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(document_number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS document_number,
  CASE WHEN regexp_replace(obligation_header_description, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(obligation_header_description, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS obligation_header_description,
  CASE WHEN regexp_replace(vendor_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(vendor_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS vendor_name,
  multiple_gh_offices, original_fy,
  CASE WHEN regexp_replace(subaward_number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(subaward_number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS subaward_number,
  subaward_amount, subaward_action_date,
  CASE WHEN regexp_replace(subawardee_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(subawardee_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS subawardee_name,
  CASE WHEN regexp_replace(subaward_description, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(subaward_description, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS subaward_description,
  CASE WHEN regexp_replace(subawardee_country_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(subawardee_country_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS subawardee_country_name,
  CASE WHEN regexp_replace(subaward_pop_country_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('', 'NA') THEN NULL ELSE regexp_replace(subaward_pop_country_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS subaward_pop_country_name
FROM subaward_current
