WITH c AS (
  SELECT document_number, list_sort(list_distinct(list(cor_aor_name) FILTER (WHERE cor_aor_name IS NOT NULL))) AS co
  FROM subaward_current GROUP BY 1
), h AS (
  SELECT contract_piid AS document_number,
         list_sort(list_distinct(list(cto_aor_person_nm) FILTER (WHERE cto_aor_person_nm IS NOT NULL))) AS ho
  FROM subaward_history GROUP BY 1
)
SELECT document_number, array_to_string(coalesce(co, []), '; ') AS current_officers,
       array_to_string(coalesce(ho, []), '; ') AS history_officers,
       CAST(len(list_filter(coalesce(co, []), lambda x: NOT list_contains(coalesce(ho, []), x))) AS INTEGER) AS n_only_current,
       CAST(len(list_filter(coalesce(ho, []), lambda x: NOT list_contains(coalesce(co, []), x))) AS INTEGER) AS n_only_history
FROM c JOIN h USING (document_number)
WHERE coalesce(co, []) <> coalesce(ho, [])
