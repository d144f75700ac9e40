WITH {{acks}}
SELECT record_id, if(a.batch_id IS NULL, r.status_id, a.status_id) AS status_id,
    a.batch_id AS answer_batch_id,
    a.batch_id IS NOT NULL AND a.status_id IS DISTINCT FROM r.status_id AS changed
FROM change_log r LEFT JOIN last_answers a USING (record_id)
