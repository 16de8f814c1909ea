WITH lines AS (
  SELECT DISTINCT * EXCLUDE (row_no, extract, report_parameter) FROM obligations WHERE document_number IS NOT NULL
), mapped AS (
  SELECT l.*, s.spsd_area_entity FROM lines l LEFT JOIN spsd_areas s
    ON coalesce(l.program_area, 'NA') || ' ' || coalesce(l.program_area_name, 'NA') = s.spsd_area
)
SELECT spsd_area_entity, original_fy, count(DISTINCT document_number) AS n_awards, count(*) AS n_lines,
       sum(obligated_amount) AS obligated
FROM mapped GROUP BY ALL
