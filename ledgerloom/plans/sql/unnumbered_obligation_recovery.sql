WITH lines AS (
  SELECT *, upper(nullif(trim(document_number, E' \t\r\n'), '')) AS number, lower(nullif(trim(vendor_name, E' \t\r\n'), '')) AS vendor,
         lower(nullif(trim(obligation_header_description, E' \t\r\n'), '')) AS about
  FROM obligations
), missing AS (
  SELECT min(row_no) AS row_no, * EXCLUDE (row_no, extract, report_parameter) FROM lines WHERE number IS NULL GROUP BY ALL
)
SELECT m.row_no, any_value(m.vendor_name) AS vendor_name, any_value(m.obligation_header_description) AS obligation_header_description,
       any_value(m.original_fy) AS original_fy, any_value(m.obligated_amount) AS obligated_amount,
       count(DISTINCT l.number) AS n_candidates, CASE WHEN count(DISTINCT l.number) = 1 THEN min(l.number) END AS document_number
FROM missing m LEFT JOIN lines l ON l.vendor = m.vendor AND l.about = m.about AND l.number IS NOT NULL
GROUP BY m.row_no
