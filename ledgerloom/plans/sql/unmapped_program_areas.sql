WITH lines AS (
  SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations WHERE document_number IS NOT NULL
), keyed AS (
  SELECT *, coalesce(program_area, 'NA') || ' ' || coalesce(program_area_name, 'NA') AS spsd_area FROM lines
)
SELECT spsd_area, count(DISTINCT document_number) AS n_awards, count(*) AS n_lines
FROM keyed WHERE spsd_area NOT IN (SELECT spsd_area FROM spsd_areas WHERE spsd_area IS NOT NULL)
GROUP BY spsd_area
