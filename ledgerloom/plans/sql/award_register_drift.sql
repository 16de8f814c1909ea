WITH r AS (SELECT DISTINCT award_number, vendor_name AS register_vendor, managing_organization AS register_organization
           FROM award_register),
m AS ({{award_master}}),
j AS (
  SELECT r.award_number, r.register_vendor, m.vendor_name AS master_vendor, r.register_organization,
         m.managing_organization AS master_organization, m.document_number IS NOT NULL AS in_master,
         r.register_vendor IS DISTINCT FROM m.vendor_name AS vendor_differs,
         r.register_organization IS DISTINCT FROM m.managing_organization AS organization_differs
  FROM r LEFT JOIN m ON r.award_number IS NOT DISTINCT FROM m.document_number
)
SELECT * FROM j WHERE NOT in_master OR vendor_differs OR organization_differs
