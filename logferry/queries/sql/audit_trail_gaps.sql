WITH {{coded_tables}},
imports AS (FROM audit WHERE code = 5),
findings(record_id, finding) AS (
    SELECT record_id, 'no_export_audit'
    FROM logged ANTI JOIN (FROM audit WHERE code = 1) USING (record_id) WHERE code IN (2, 9)
    UNION SELECT record_id, 'no_import_audit' FROM inbox ANTI JOIN imports USING (record_id)
    UNION SELECT record_id, 'vanished' FROM imports ANTI JOIN inbox USING (record_id)
    UNION SELECT record_id, 'no_successful_run' FROM imports ANTI JOIN (
        FROM imports SEMI JOIN (FROM runs WHERE code = 2) USING (run_id)
    ) USING (record_id)
)
SELECT record_id, finding, count(audit_id) AS n_audit_rows
FROM findings LEFT JOIN audit USING (record_id) GROUP BY ALL
