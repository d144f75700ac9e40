-- The tables with their guids resolved to codes, and change records with their business row.
statuses AS (SELECT code_id AS status_id, code FROM code_catalog WHERE kind = 'record_status'),
run_statuses AS (SELECT code_id AS run_status_id, code FROM code_catalog WHERE kind = 'run_status'),
sync_interfaces AS (
    SELECT interface_id, company_id
    FROM interfaces JOIN code_catalog ON code_id = interface_type_id
    WHERE kind = 'interface_type' AND code = 4
),
logged AS (
    SELECT r.*, company_id, code, nullif(rtrim(primary_key, ' '), '') AS row_key
    FROM change_log r LEFT JOIN branches USING (branch_id) LEFT JOIN statuses USING (status_id)
),
held AS (
    SELECT r.*, company_id, code, nullif(rtrim(primary_key, ' '), '') AS row_key
    FROM inbox r LEFT JOIN branches USING (branch_id) LEFT JOIN statuses USING (status_id)
),
runs AS (SELECT * FROM run_log LEFT JOIN run_statuses USING (run_status_id)),
audit AS (SELECT * FROM record_audit LEFT JOIN statuses USING (status_id))
