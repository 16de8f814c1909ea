SELECT subaward_pop_country_name, count(*) AS n_rows, coalesce(sum(subaward_amount), 0) AS total_amount,
       coalesce(sum(subaward_amount) FILTER (WHERE subawardee_country_name = subaward_pop_country_name), 0) AS local_amount,
       CASE WHEN coalesce(sum(subaward_amount), 0) <> 0 THEN
         coalesce(sum(subaward_amount) FILTER (WHERE subawardee_country_name = subaward_pop_country_name), 0)
         / sum(subaward_amount) END AS local_share
FROM (SELECT DISTINCT * FROM subaward_current) WHERE subaward_pop_country_name IS NOT NULL
GROUP BY subaward_pop_country_name
