SELECT DISTINCT v.im_number, v.spsd_area, s.spsd_area_entity AS area_entity, cb.managing_gh_entity AS cross_bureau_entity
FROM {{plan_versions}} v
JOIN cross_bureau cb ON CAST(v.im_number AS BIGINT) = cb.im_number
JOIN spsd_areas s ON v.spsd_area = s.spsd_area
WHERE cb.managing_gh_entity IS NOT NULL
  AND (s.spsd_area_entity IS NULL OR s.spsd_area_entity <> cb.managing_gh_entity)
