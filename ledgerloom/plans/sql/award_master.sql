-- One row per award: first line in input order (HL before GH, then row_no), entity list and as-of date.
WITH src AS (
  SELECT *, CASE extract WHEN 'HL' THEN 0 WHEN 'GH' THEN 1 ELSE 2 END AS er
  FROM obligations WHERE document_number IS NOT NULL
), lines AS (
  SELECT document_number, vendor_name, program_area, program_area_name, managing_organization, cor_aor_name,
         contact, obligation_header_description, equivalent_spsd_area_code,
         min(er * 1000000000000 + row_no) AS o
  FROM src GROUP BY ALL
), joined AS (
  SELECT l.*, s.spsd_area_entity
  FROM lines l LEFT JOIN spsd_areas s
    ON coalesce(l.program_area, 'NA') || ' ' || coalesce(l.program_area_name, 'NA') = s.spsd_area
), flags AS (
  SELECT document_number, obligation_header_description,
         count(DISTINCT spsd_area_entity) + max(CASE WHEN spsd_area_entity IS NULL THEN 1 ELSE 0 END) > 1
           AS multiple_spsd_area_entities
  FROM joined GROUP BY ALL
), ent AS (
  SELECT document_number, obligation_header_description, spsd_area_entity, min(o) AS o FROM joined GROUP BY ALL
), lists AS (
  SELECT document_number, obligation_header_description,
         replace(replace(string_agg(coalesce(spsd_area_entity, 'NA'), '; '
                 ORDER BY o, spsd_area_entity NULLS LAST), '; NA', ''), 'NA', '') AS spsd_area_entities
  FROM ent GROUP BY ALL
), firsts AS (
  SELECT DISTINCT ON (document_number) document_number, vendor_name, managing_organization, cor_aor_name,
         contact, obligation_header_description
  FROM src ORDER BY document_number, er, row_no
), as_of AS (
  SELECT (SELECT CAST(coalesce(try_strptime(trim(report_parameter), '%m/%d/%Y %I:%M:%S %p'),
                               try_strptime(trim(report_parameter), '%m/%d/%Y %H:%M:%S')) AS DATE)
          FROM obligations WHERE extract = 'HL' ORDER BY row_no LIMIT 1) AS as_of_date
)
SELECT f.document_number, f.vendor_name, f.managing_organization, f.cor_aor_name, f.contact,
       f.obligation_header_description, fl.multiple_spsd_area_entities, li.spsd_area_entities, as_of.as_of_date
FROM firsts f
LEFT JOIN flags fl ON f.document_number = fl.document_number
  AND f.obligation_header_description IS NOT DISTINCT FROM fl.obligation_header_description
LEFT JOIN lists li ON f.document_number = li.document_number
  AND f.obligation_header_description IS NOT DISTINCT FROM li.obligation_header_description
CROSS JOIN as_of
