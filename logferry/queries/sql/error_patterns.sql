WITH messages AS (
    SELECT 'run_log' AS source, run_id, created_at, error_message FROM run_log
    UNION ALL SELECT 'record_audit', run_id, created_at, error_message FROM record_audit
)
SELECT source,
    (regexp_split_to_array(error_message, '[\r\n]')[1]).regexp_replace({{guid}}, '<id>', 'g')
        .regexp_replace('[0-9]+', '#', 'g').regexp_replace('[ \t]+', ' ', 'g').trim(' ') AS pattern,
    count(*) AS n_messages, count(DISTINCT run_id) AS n_runs,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM messages WHERE error_message IS NOT NULL GROUP BY ALL
