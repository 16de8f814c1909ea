WITH s AS (SELECT cor_aor_name, 1 AS s, 0 AS a FROM {{new_subawards}} x
           UNION ALL SELECT cor_aor_name, 0, 1 FROM {{new_awards}} y)
SELECT cor_aor_name, CAST(sum(s) AS BIGINT) AS new_subawards, CAST(sum(a) AS BIGINT) AS new_awards FROM s GROUP BY 1
