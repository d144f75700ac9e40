WITH {{coded_tables}},
targets AS (
    SELECT 'branch' AS target, branch_id AS id FROM branches
    UNION SELECT 'status', status_id FROM statuses
    UNION SELECT 'interface', interface_id FROM interfaces
    UNION SELECT 'run', run_id FROM run_log
    UNION SELECT 'record', record_id FROM change_log
    UNION SELECT 'record', record_id FROM inbox
),
checks(check_name, target, ids) AS (
    SELECT 'change_log.branch_id', 'branch', list(branch_id) FROM change_log
    UNION ALL SELECT 'change_log.secondary_branch_id', 'branch', list(secondary_branch_id)
        FROM change_log
    UNION ALL SELECT 'inbox.branch_id', 'branch', list(branch_id) FROM inbox
    UNION ALL SELECT 'run_log.branch_id', 'branch', list(branch_id) FROM run_log
    UNION ALL SELECT 'change_log.status_id', 'status', list(status_id) FROM change_log
    UNION ALL SELECT 'inbox.status_id', 'status', list(status_id) FROM inbox
    UNION ALL SELECT 'run_log.interface_id', 'interface', list(interface_id) FROM run_log
    UNION ALL SELECT 'record_audit.run_id', 'run', list(run_id) FROM record_audit
    UNION ALL SELECT 'record_audit.record_id', 'record', list(record_id) FROM record_audit
),
uses AS (
    SELECT check_name, u.id, u.id <> {{nil}} AND t.id IS NULL AS dangles
    FROM (SELECT check_name, target, unnest(ids) AS id FROM checks) u
    LEFT JOIN targets t ON t.target = u.target AND t.id = u.id
)
SELECT c.check_name, count(u.check_name) AS n_rows, count(u.check_name) - count(id) AS n_null,
    count(*) FILTER (id = {{nil}}) AS n_nil, count(*) FILTER (dangles) AS n_dangling,
    count(DISTINCT id) FILTER (dangles) AS n_dangling_ids
FROM checks c LEFT JOIN uses u ON u.check_name = c.check_name
GROUP BY c.check_name
