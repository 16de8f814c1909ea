WITH h AS (
  SELECT contract_piid AS document_number,
         count(DISTINCT cto_aor_person_id_pa_office) + max(CASE WHEN cto_aor_person_id_pa_office IS NULL THEN 1 ELSE 0 END) > 1
           AS history_flag
  FROM subaward_history GROUP BY 1
), c AS (
  SELECT document_number,
         CASE WHEN bool_and(multiple_gh_offices) THEN 'true' WHEN NOT bool_or(multiple_gh_offices) THEN 'false'
              ELSE 'mixed' END AS current_flag
  FROM subaward_current WHERE multiple_gh_offices IS NOT NULL GROUP BY 1
)
SELECT c.document_number, c.current_flag, h.history_flag
FROM c LEFT JOIN h ON c.document_number IS NOT DISTINCT FROM h.document_number
WHERE h.history_flag IS NULL OR c.current_flag <> CASE WHEN h.history_flag THEN 'true' ELSE 'false' END
