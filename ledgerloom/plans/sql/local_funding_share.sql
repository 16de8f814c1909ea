WITH lines AS (
  SELECT b.*, EXISTS (
    SELECT 1 FROM partner_types p
    WHERE p.partner_type = 'Local' AND p.operating_unit IS NOT DISTINCT FROM b.operating_unit
      AND p.planning_cycle IS NOT DISTINCT FROM b.planning_cycle AND p.mechanism_id IS NOT DISTINCT FROM b.mechanism_id
      AND p.funding_agency IS NOT DISTINCT FROM b.funding_agency AND p.partner_name IS NOT DISTINCT FROM b.partner_name
  ) AS is_local
  FROM budget_lines b
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
)
SELECT planning_cycle, operating_unit,
       coalesce(sum(total_planned_funding), 0) AS total_funding,
       coalesce(sum(total_planned_funding) FILTER (WHERE is_local), 0) AS local_funding,
       CASE WHEN coalesce(sum(total_planned_funding), 0) <> 0
            THEN coalesce(sum(total_planned_funding) FILTER (WHERE is_local), 0) / sum(total_planned_funding) END
         AS local_share
FROM lines GROUP BY ALL
