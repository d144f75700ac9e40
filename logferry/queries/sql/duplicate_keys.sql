WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT company_id, table_id, row_key, count(*) AS n_versions, max(origin_seq) AS max_seq,
    count(*) FILTER (next_code = 6) AS n_outdated
FROM claims WHERE batch_no = 0 AND table_id IS NOT NULL AND row_key IS NOT NULL
GROUP BY ALL HAVING n_versions > 1
