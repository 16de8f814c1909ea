WITH v AS ({{plan_versions}}), hp AS ({{hp_status_clean}}), tbd AS ({{tbd_status_clean}}),
m AS (SELECT im_number, count(*) AS n_plan_rows FROM v WHERE im_number IS NOT NULL GROUP BY im_number)
SELECT * FROM (
  SELECT m.im_number,
         EXISTS (SELECT 1 FROM hp WHERE hp.im_number = m.im_number) AS in_hp,
         EXISTS (SELECT 1 FROM tbd WHERE tbd.im_number = m.im_number) AS in_tbd,
         m.n_plan_rows
  FROM m) WHERE NOT (in_hp AND in_tbd)
