WITH p AS (
  SELECT version, operating_unit, implementing_mechanism, im_number AS im_number_raw, amount,
         regexp_full_match(trim(im_number), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_num,
         trunc(TRY_CAST(trim(im_number) AS DOUBLE)) AS v
  FROM plan_lines
  WHERE operating_unit IS NOT NULL AND operating_unit <> 'Office of U.S. Foreign Assistance Resources'
    AND im_number IS NOT NULL
)
SELECT version, operating_unit, implementing_mechanism, im_number_raw, amount,
       CASE WHEN NOT is_num THEN 'not a number' ELSE 'out of range' END AS reason
FROM p WHERE NOT is_num OR NOT (v BETWEEN -2147483647 AND 2147483647)
