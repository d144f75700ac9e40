WITH {{coded_tables}},
imports AS (
    SELECT run_id,
        row_number() OVER (PARTITION BY record_id ORDER BY created_at, audit_id) > 1 AS is_replay
    FROM audit WHERE code = 5
)
SELECT branch_id, count(DISTINCT run_id) AS n_runs, count(*) AS n_imports,
    count(*) FILTER (is_replay) AS n_replays, n_replays / n_imports AS replay_rate,
    n_runs - count(DISTINCT run_id) FILTER (NOT is_replay) AS n_wasted_runs
FROM imports JOIN run_log USING (run_id)
WHERE branch_id IS NOT NULL GROUP BY branch_id
