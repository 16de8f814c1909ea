WITH firsts AS (
  SELECT * FROM award_reference_runs QUALIFY row_number() OVER (PARTITION BY run_date, document_number ORDER BY row_no) = 1
), dates AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date FROM (SELECT DISTINCT run_date FROM award_reference_runs)
), offices AS (
  SELECT *, list_sort(list_distinct(list_filter(string_split(coalesce(spsd_area_entities, ''), '; '), lambda x: x <> ''))) AS entities FROM firsts
), flagged AS (
  SELECT n.run_date, d.previous_run_date, n.document_number,
         n.vendor_name IS DISTINCT FROM o.vendor_name AS vendor_changed,
         n.gh_office IS DISTINCT FROM o.gh_office OR n.multiple_gh_offices IS DISTINCT FROM o.multiple_gh_offices AS office_changed,
         n.entities <> o.entities AS entities_changed,
         o.vendor_name AS old_vendor_name, n.vendor_name AS new_vendor_name,
         o.multiple_gh_offices AS old_multiple_gh_offices, n.multiple_gh_offices AS new_multiple_gh_offices,
         o.gh_office AS old_gh_office, n.gh_office AS new_gh_office,
         o.spsd_area_entities AS old_spsd_area_entities, n.spsd_area_entities AS new_spsd_area_entities
  FROM offices n JOIN dates d USING (run_date) JOIN offices o ON o.run_date = d.previous_run_date AND o.document_number = n.document_number
)
SELECT * FROM flagged WHERE vendor_changed OR office_changed OR entities_changed
