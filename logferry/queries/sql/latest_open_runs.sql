WITH {{coded_tables}}, {{open_runs}},
companies AS (SELECT company_id FROM branches UNION SELECT company_id FROM interfaces)
SELECT company_id,
    (SELECT count(*) FROM sync_interfaces i WHERE i.company_id = c.company_id) AS n_interfaces,
    run_id, opened_at, coalesce(n_open - 1, 0) AS n_abandoned
FROM companies c LEFT JOIN open_runs USING (company_id)
WHERE company_id IS NOT NULL
