WITH {{coded_tables}},
ready AS (
    SELECT *, max(origin_seq) OVER (PARTITION BY company_id, table_id, row_key) AS max_seq
    FROM logged
    WHERE code = 1 AND company_id IS NOT NULL AND table_id IS NOT NULL AND row_key IS NOT NULL
)
SELECT company_id, table_id, row_key, count(*) AS n_versions, max_seq,
    count(*) FILTER (origin_seq < max_seq) AS n_outdated
FROM ready GROUP BY ALL HAVING n_versions > 1
