WITH lines AS (
  SELECT * FROM budget_lines
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
), long AS (
  SELECT mechanism_id, line_id, 1 AS pos, 'AGYW' AS area, agyw AS amount FROM lines
  UNION ALL SELECT mechanism_id, line_id, 2, 'GBV', gbv FROM lines
  UNION ALL SELECT mechanism_id, line_id, 3, 'Gender equality', gender_equality FROM lines
  UNION ALL SELECT mechanism_id, line_id, 4, 'MSM and TG key pops', msm_tg_key_pops FROM lines
  UNION ALL SELECT mechanism_id, line_id, 5, 'SW key pops', sw_key_pops FROM lines
  UNION ALL SELECT mechanism_id, line_id, 6, 'CIRC', circ FROM lines
  UNION ALL SELECT mechanism_id, line_id, 7, 'SE', se FROM lines
), firsts AS (
  SELECT mechanism_id, area, min(line_id * 10 + pos) AS o
  FROM long WHERE amount > 0 AND NOT isnan(amount) GROUP BY ALL
)
SELECT mechanism_id, string_agg(area, '; ' ORDER BY o) AS mechanism_areas FROM firsts GROUP BY mechanism_id
