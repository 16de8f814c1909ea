WITH lines AS (
  SELECT * EXCLUDE (row_no, extract, report_parameter),
         max(CASE WHEN extract = 'HL' THEN 1 ELSE 0 END) AS hl, max(CASE WHEN extract = 'GH' THEN 1 ELSE 0 END) AS gh
  FROM obligations WHERE document_number IS NOT NULL GROUP BY ALL
)
SELECT document_number,
       CAST(sum(CASE WHEN hl = 1 AND gh = 0 THEN 1 ELSE 0 END) AS BIGINT) AS only_hl,
       CAST(sum(CASE WHEN hl = 0 AND gh = 1 THEN 1 ELSE 0 END) AS BIGINT) AS only_gh,
       CAST(sum(CASE WHEN hl = 1 AND gh = 1 THEN 1 ELSE 0 END) AS BIGINT) AS in_both
FROM lines GROUP BY document_number
