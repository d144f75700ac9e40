WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}, {{open_runs}}
SELECT record_id, company_id,
    regexp_replace(md5(concat_ws('/', 'export', run_id, record_id, 0)), {{guid_layout}})
        AS audit_id,
    run_id, status_id, created_by, {{now}} AS created_at
FROM exported JOIN open_runs USING (company_id)
