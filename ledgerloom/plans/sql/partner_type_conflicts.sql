SELECT operating_unit, planning_cycle, mechanism_id, funding_agency, partner_name,
       count(DISTINCT partner_type) + max(CASE WHEN partner_type IS NULL THEN 1 ELSE 0 END) AS n_types,
       coalesce(array_to_string(list_sort(list_distinct(list(partner_type))), '; '), '') AS partner_types_seen
FROM partner_types GROUP BY ALL
HAVING count(DISTINCT partner_type) + max(CASE WHEN partner_type IS NULL THEN 1 ELSE 0 END) > 1
