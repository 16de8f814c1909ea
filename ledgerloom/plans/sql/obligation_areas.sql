-- Distinct keyed obligation lines mapped to their area's owning office(s).
WITH lines AS (
  SELECT DISTINCT document_number, vendor_name, program_area, program_area_name, managing_organization,
         cor_aor_name, contact, obligation_header_description, equivalent_spsd_area_code
  FROM obligations WHERE document_number IS NOT NULL
), keyed AS (
  SELECT *, coalesce(program_area, 'NA') || ' ' || coalesce(program_area_name, 'NA') AS spsd_area FROM lines
)
SELECT k.*, s.spsd_area_entity
FROM keyed k LEFT JOIN spsd_areas s ON k.spsd_area IS NOT DISTINCT FROM s.spsd_area
