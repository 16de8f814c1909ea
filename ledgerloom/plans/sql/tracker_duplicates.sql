WITH hp AS ({{hp_status_clean}})
SELECT hp.*, count(*) OVER (PARTITION BY im_number, account, spsd_area) > 1 AS dup FROM hp
