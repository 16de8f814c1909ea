WITH pairs AS (
  SELECT DISTINCT document_number, vendor_name FROM (
    SELECT document_number, vendor_name FROM obligations
    UNION ALL SELECT award_number, vendor_name FROM award_register
    UNION ALL SELECT contract_piid, vendor_name FROM subaward_history
    UNION ALL SELECT document_number, vendor_name FROM subaward_current)
  WHERE document_number IS NOT NULL AND vendor_name IS NOT NULL
), n AS (
  SELECT *, lower(trim(regexp_replace(vendor_name, '\s+', ' ', 'g'))) AS normalized_vendor FROM pairs
)
SELECT document_number, normalized_vendor, count(*) AS n_variants,
       array_to_string(list_sort(list(vendor_name)), ' | ') AS variants
FROM n WHERE normalized_vendor <> '' GROUP BY 1, 2 HAVING count(*) > 1
