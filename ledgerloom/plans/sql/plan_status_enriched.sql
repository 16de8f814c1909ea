WITH f AS ({{plan_status_flagged}}),
vendors AS (SELECT DISTINCT award_number, vendor_name FROM award_register)
SELECT f.*, vendors.vendor_name AS award_vendor_name
FROM f LEFT JOIN vendors ON f.award_number IS NOT DISTINCT FROM vendors.award_number
  AND f.tbd_flag = 'Award Number not blank, marked as TBD'
