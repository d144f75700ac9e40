WITH {{coded_tables}}
SELECT record_id, count(*) FILTER (code = 1) AS n_exports, count(*) FILTER (code = 5) AS n_imports,
    min(created_at) FILTER (code = 1) AS first_exported_at,
    min(created_at) FILTER (code = 5) AS first_imported_at,
    string_agg(coalesce(code::VARCHAR, '?'), '>' ORDER BY created_at, audit_id) AS path,
    last(run_id ORDER BY created_at, audit_id) AS last_run_id,
    last(error_message ORDER BY created_at, audit_id) FILTER (error_message IS NOT NULL)
        AS last_error
FROM audit GROUP BY record_id
