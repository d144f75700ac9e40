WITH {{coded_tables}}
SELECT company_id, date_trunc('hour', created_at) AS hour_start, count(*) AS n_runs,
    count(*) FILTER (code = 0) AS n_failed, count(*) FILTER (code = 2) AS n_success,
    n_failed / nullif(n_failed + n_success, 0) AS failure_rate
FROM runs SEMI JOIN sync_interfaces USING (interface_id) JOIN branches USING (branch_id)
WHERE created_at IS NOT NULL AND company_id IS NOT NULL
GROUP BY company_id, hour_start
