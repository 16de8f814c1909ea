SELECT operating_unit, account, im_number, staffing_or_operations, spsd_area, mechanism_status_all_hp,
       staff_signed_all_hp, mechanism_status_all_hp_2020_2022
FROM hp_status WHERE fy2022_op_current IS NOT NULL AND NOT isnan(fy2022_op_current)
