WITH RECURSIVE {{coded_tables}}, {{link_limits}},
backlogs AS (
    SELECT company_id, count(*) AS n_ready
    FROM logged WHERE code = 1 AND company_id IS NOT NULL GROUP BY ALL
)
SELECT company_id, n_ready, coalesce(l.batch_size, 0) AS batch_size,
    CASE
        WHEN company_id NOT IN (SELECT link_id FROM link_probes) THEN 'unknown'
        WHEN l.batch_size IS NULL THEN 'down'
        ELSE 'up'
    END AS link_state,
    ceil(n_ready / l.batch_size)::BIGINT AS n_cycles,
    {{now}} + to_minutes(n_cycles) AS drained_at
FROM backlogs LEFT JOIN limits l USING (company_id)
