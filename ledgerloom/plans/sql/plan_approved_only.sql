SELECT a.operating_unit, a.spsd_area, a.account, a.usaid_bureau, a.im_number, a.implementing_mechanism,
       a.award_number, a.prime_partner, a.metrics, a.amount AS op_approved
FROM plan_lines a
WHERE a.version = 'approved' AND a.operating_unit IS NOT NULL
  AND a.operating_unit <> 'Office of U.S. Foreign Assistance Resources'
  AND NOT EXISTS (
    SELECT 1 FROM plan_lines c WHERE c.version = 'current'
      AND c.operating_unit IS NOT DISTINCT FROM a.operating_unit AND c.spsd_area IS NOT DISTINCT FROM a.spsd_area
      AND c.account IS NOT DISTINCT FROM a.account AND c.usaid_bureau IS NOT DISTINCT FROM a.usaid_bureau
      AND c.im_number IS NOT DISTINCT FROM a.im_number
      AND c.implementing_mechanism IS NOT DISTINCT FROM a.implementing_mechanism
      AND c.award_number IS NOT DISTINCT FROM a.award_number AND c.prime_partner IS NOT DISTINCT FROM a.prime_partner
      AND c.metrics IS NOT DISTINCT FROM a.metrics)
