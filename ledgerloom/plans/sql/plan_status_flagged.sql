-- Plan lines enriched with cross-bureau owner, area owner, trackers and the TBD flag (before the vendor join).
WITH v AS ({{plan_versions}}), hp AS ({{hp_status_clean}}), tbd AS ({{tbd_status_clean}}),
j AS (
  SELECT v.*, cb.managing_gh_entity AS cb_entity, s.spsd_area_entity, hp.staffing_or_operations,
         hp.mechanism_status_all_hp, hp.staff_signed_all_hp, hp.mechanism_status_all_hp_2020_2022,
         tbd.mechanism_status_apr2023, tbd.signed_off_by_mission, tbd.hq_support_needed, tbd.additional_comments
  FROM v
  LEFT JOIN cross_bureau cb ON CAST(v.im_number AS BIGINT) IS NOT DISTINCT FROM cb.im_number
  LEFT JOIN spsd_areas s ON v.spsd_area IS NOT DISTINCT FROM s.spsd_area
  LEFT JOIN hp ON v.operating_unit IS NOT DISTINCT FROM hp.operating_unit AND v.account IS NOT DISTINCT FROM hp.account
    AND CAST(v.im_number AS BIGINT) IS NOT DISTINCT FROM hp.im_number AND v.spsd_area IS NOT DISTINCT FROM hp.spsd_area
  LEFT JOIN tbd ON CAST(v.im_number AS BIGINT) IS NOT DISTINCT FROM tbd.im_number
    AND v.account IS NOT DISTINCT FROM tbd.account
)
SELECT usaid_bureau, operating_unit, spsd_area, coalesce(cb_entity, spsd_area_entity) AS managing_gh_entity,
       cb_entity IS NOT NULL AS cross_bureau_im, account, im_number, implementing_mechanism, im_narrative,
       award_number, prime_partner, staffing_or_operations, mechanism_status_all_hp, staff_signed_all_hp,
       mechanism_status_all_hp_2020_2022, mechanism_status_apr2023, signed_off_by_mission, hq_support_needed,
       additional_comments, op_current, op_approved,
       CASE WHEN coalesce(award_number = 'To be Determined' OR award_number LIKE '%TBD%', false) THEN 'TBD'
            WHEN coalesce(mechanism_status_all_hp LIKE '%TBD%', false)
              OR coalesce(mechanism_status_all_hp_2020_2022 LIKE '%TBD%', false)
              OR coalesce(mechanism_status_apr2023 LIKE '%TBD%', false)
            THEN 'Award Number not blank, marked as TBD' END AS tbd_flag
FROM j
