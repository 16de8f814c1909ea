SELECT im_number, account, mechanism_status_apr2023, signed_off_by_mission,
       CASE WHEN hq_support_needed IN ('N/A', 'NA',
              'n/a this award is on hold until further notice due to the non-permissive operating environment',
              'Not at the moment') OR hq_support_needed LIKE '%None%' THEN NULL ELSE hq_support_needed END
         AS hq_support_needed,
       additional_comments
FROM tbd_status WHERE im_number IS NOT NULL
