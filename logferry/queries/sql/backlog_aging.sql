WITH {{coded_tables}}
SELECT company_id,
    count(*) FILTER (code = 1) AS n_ready,
    coalesce(sum(strlen(payload)) FILTER (code = 1), 0)::BIGINT AS ready_bytes,
    min(created_at) FILTER (code = 1) AS oldest_ready,
    count(*) FILTER (code = 1 AND created_at < {{now}} - INTERVAL 24 HOUR) AS n_over_day,
    count(*) FILTER (code = 1 AND created_at < {{now}} - INTERVAL 168 HOUR) AS n_over_week,
    count(*) FILTER (code = 1 AND created_at IS NULL) AS n_undated,
    count(*) FILTER (code = 9) AS n_unconfirmed,
    min(created_at) FILTER (code = 9) AS oldest_unconfirmed,
    count(*) FILTER (code = 5) AS n_stranded
FROM (SELECT DISTINCT company_id FROM branches WHERE company_id IS NOT NULL)
LEFT JOIN logged USING (company_id)
GROUP BY ALL
