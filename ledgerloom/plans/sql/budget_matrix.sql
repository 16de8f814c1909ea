WITH lines AS (
  SELECT * FROM budget_lines
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
), types AS (
  SELECT DISTINCT operating_unit, planning_cycle, mechanism_id, funding_agency, partner_name, partner_type FROM partner_types
), areas AS ({{mechanism_areas}})
SELECT l.line_id, l.planning_cycle, l.operating_unit, u.ou_type, u.ou_designation, l.funding_agency, l.mechanism_id,
       a.mechanism_areas, l.mechanism_name, l.award_number, l.prime_partner_duns, l.partner_name, l.partner_org_type,
       l.is_indigenous_partner, l.record_type, l.initiative, l.funding_category, l.agyw, l.gbv, l.gender_equality,
       l.msm_tg_key_pops, l.sw_key_pops, l.applied_pipeline_amount, l.total_planned_funding,
       (l.partner_name = 'TBD') AND (l.record_type = 'Implementing Mechanism') AS tbd_flag
FROM lines l
LEFT JOIN operating_units u ON l.operating_unit IS NOT DISTINCT FROM u.operating_unit
LEFT JOIN types t ON l.operating_unit IS NOT DISTINCT FROM t.operating_unit
  AND l.planning_cycle IS NOT DISTINCT FROM t.planning_cycle AND l.mechanism_id IS NOT DISTINCT FROM t.mechanism_id
  AND l.funding_agency IS NOT DISTINCT FROM t.funding_agency AND l.partner_name IS NOT DISTINCT FROM t.partner_name
LEFT JOIN areas a ON l.mechanism_id IS NOT DISTINCT FROM a.mechanism_id
