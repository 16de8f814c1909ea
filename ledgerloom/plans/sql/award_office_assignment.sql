-- Award master plus the GH office summary of the subaward history.
WITH offices AS (
  SELECT contract_piid,
         count(DISTINCT cto_aor_person_id_pa_office)
           + max(CASE WHEN cto_aor_person_id_pa_office IS NULL THEN 1 ELSE 0 END) AS n,
         max(cto_aor_person_id_pa_office) AS office
  FROM subaward_history GROUP BY contract_piid
)
SELECT m.*, o.n > 1 AS multiple_gh_offices, CASE WHEN o.n = 1 THEN o.office END AS gh_office
FROM {{award_master}} m LEFT JOIN offices o ON m.document_number = o.contract_piid
