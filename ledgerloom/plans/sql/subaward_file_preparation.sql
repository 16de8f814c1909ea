SELECT r.cor_aor_name, r.managing_organization, e.document_number, r.obligation_header_description, r.vendor_name, r.multiple_gh_offices,
       e.original_fy, e.subaward_number, e.subaward_amount, e.subaward_action_date, e.subawardee_name, e.subaward_description,
       e.subawardee_country_name, e.subaward_pop_country_name
FROM subaward_current e LEFT JOIN {{award_office_assignment}} r ON r.document_number = e.document_number
