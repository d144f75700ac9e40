WITH {{coded_tables}},
numbered AS (
    SELECT *, lead(created_at) OVER history AS next_at,
        row_number() OVER history AS n,
        n - row_number() OVER (PARTITION BY branch_id, code ORDER BY created_at, run_id) AS island
    FROM runs SEMI JOIN sync_interfaces USING (interface_id)
    WHERE branch_id IS NOT NULL AND created_at IS NOT NULL AND code IN (0, 2, 3)
    WINDOW history AS (PARTITION BY branch_id ORDER BY created_at, run_id)
)
SELECT branch_id, first(run_id ORDER BY n) AS first_run_id, count(*) AS n_failures,
    min(created_at) AS started_at, max(created_at) AS last_failed_at,
    last(next_at ORDER BY n) AS recovered_at, last(error_message ORDER BY n) AS last_error
FROM numbered WHERE code = 0 GROUP BY branch_id, island HAVING n_failures > 1
