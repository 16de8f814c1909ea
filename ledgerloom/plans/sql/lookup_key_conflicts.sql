SELECT 'operating_units' AS lookup, operating_unit AS key_value, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM operating_units) GROUP BY operating_unit HAVING count(*) > 1
UNION ALL
SELECT 'spsd_areas', spsd_area, count(*) FROM (SELECT DISTINCT * FROM spsd_areas) GROUP BY spsd_area HAVING count(*) > 1
UNION ALL
SELECT 'cross_bureau', CAST(im_number AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM cross_bureau)
GROUP BY im_number HAVING count(*) > 1
UNION ALL
SELECT 'award_register', award_number, count(*) FROM (SELECT DISTINCT award_number, vendor_name FROM award_register)
GROUP BY award_number HAVING count(*) > 1
