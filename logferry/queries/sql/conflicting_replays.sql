WITH {{deliveries}},
copies AS (
    SELECT record_id, origin_seq, primary_key, payload, is_delete, batch_id FROM kept
    UNION ALL
    SELECT record_id, origin_seq, primary_key, payload, is_delete, NULL FROM inbox
)
SELECT record_id, count(*) AS n_copies,
    count(DISTINCT (origin_seq, primary_key, payload, is_delete)) AS n_contents,
    count(batch_id) < count(*) AS in_inbox,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM copies GROUP BY record_id HAVING n_contents > 1
