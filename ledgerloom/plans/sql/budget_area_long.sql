WITH lines AS (
  SELECT * FROM budget_lines
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
)
SELECT line_id, mechanism_id, planning_cycle, 'AGYW' AS area, 1 AS position, agyw AS amount FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'GBV', 2, gbv FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'Gender equality', 3, gender_equality FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'MSM and TG key pops', 4, msm_tg_key_pops FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'SW key pops', 5, sw_key_pops FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'CIRC', 6, circ FROM lines
UNION ALL SELECT line_id, mechanism_id, planning_cycle, 'SE', 7, se FROM lines
