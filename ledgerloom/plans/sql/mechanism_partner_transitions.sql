WITH sets AS (
  SELECT mechanism_id, planning_cycle,
         coalesce(list_sort(list_distinct(list(partner_name) FILTER (WHERE partner_name IS NOT NULL))), []) AS partners
  FROM budget_lines
  WHERE planning_cycle IS NOT NULL AND planning_cycle <> 'Office of U.S. Foreign Assistance Resources'
    AND mechanism_id IS NOT NULL
  GROUP BY ALL
), paired AS (
  SELECT mechanism_id,
         lag(planning_cycle) OVER (PARTITION BY mechanism_id ORDER BY planning_cycle) AS from_cycle,
         planning_cycle AS to_cycle,
         lag(partners) OVER (PARTITION BY mechanism_id ORDER BY planning_cycle) AS from_p, partners AS to_p
  FROM sets
)
SELECT mechanism_id, from_cycle, to_cycle, array_to_string(from_p, '; ') AS from_partners,
       array_to_string(to_p, '; ') AS to_partners
FROM paired WHERE from_cycle IS NOT NULL AND from_p <> to_p
