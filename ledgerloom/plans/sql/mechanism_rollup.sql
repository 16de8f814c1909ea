WITH lines AS (
  SELECT * FROM budget_lines
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
), types AS (
  SELECT DISTINCT operating_unit, planning_cycle, mechanism_id, funding_agency, partner_name, partner_type FROM partner_types
), areas AS ({{mechanism_areas}}),
m AS (
  SELECT l.*, u.ou_type, u.ou_designation, a.mechanism_areas, t.partner_type AS partner_type_from_mech_file,
         (l.partner_name = 'TBD') AND (l.record_type = 'Implementing Mechanism') AS tbd_flag
  FROM lines l
  LEFT JOIN operating_units u ON l.operating_unit IS NOT DISTINCT FROM u.operating_unit
  LEFT JOIN types t ON l.operating_unit IS NOT DISTINCT FROM t.operating_unit
    AND l.planning_cycle IS NOT DISTINCT FROM t.planning_cycle AND l.mechanism_id IS NOT DISTINCT FROM t.mechanism_id
    AND l.funding_agency IS NOT DISTINCT FROM t.funding_agency AND l.partner_name IS NOT DISTINCT FROM t.partner_name
  LEFT JOIN areas a ON l.mechanism_id IS NOT DISTINCT FROM a.mechanism_id
), funding AS (
  SELECT planning_cycle, mechanism_id, partner_name,
         CASE WHEN count(total_planned_funding) = count(*) THEN sum(total_planned_funding) END AS total_planned_funding
  FROM m GROUP BY ALL
), d AS (
  SELECT DISTINCT planning_cycle, operating_unit, ou_type, ou_designation, funding_agency, mechanism_id, mechanism_areas,
         mechanism_name, award_number, prime_partner_duns, partner_name, partner_org_type, is_indigenous_partner,
         record_type, tbd_flag, partner_type_from_mech_file
  FROM m
)
SELECT d.planning_cycle, d.operating_unit, d.ou_type, d.ou_designation, d.funding_agency, d.mechanism_id,
       d.mechanism_areas, d.mechanism_name, d.award_number, d.prime_partner_duns, d.partner_name, d.partner_org_type,
       d.is_indigenous_partner, d.record_type, d.tbd_flag, f.total_planned_funding, d.partner_type_from_mech_file,
       CASE WHEN d.record_type = 'Management and Operations' THEN 'N/A (Management and Operations)'
            WHEN d.partner_name IS NULL AND d.record_type = 'Implementing Mechanism' THEN 'Check'
            WHEN d.partner_type_from_mech_file = 'TBD Local' THEN 'TBD - Expected Local NGO'
            WHEN d.partner_type_from_mech_file = 'TBD' THEN 'TBD - Unknown' END AS partner_type_final
FROM d LEFT JOIN funding f ON d.planning_cycle IS NOT DISTINCT FROM f.planning_cycle
  AND d.mechanism_id IS NOT DISTINCT FROM f.mechanism_id AND d.partner_name IS NOT DISTINCT FROM f.partner_name
