-- The fault of each handshake message, if any, and the pairs of the accepted ones.
bodies AS (SELECT DISTINCT batch_id, kind, body FROM ack_batches),
{{body_elements}},
pairs AS (
    SELECT batch_id, pos, json_type(item) AS item_type,
        lower(coalesce(item ->> 'SSReplicationDataUID', item ->> 'ssReplicationDataUID'))
            AS record_id,
        lower(coalesce(item ->> 'SSReplicationStatusUID', item ->> 'ssReplicationStatusUID'))
            AS status_id
    FROM items
),
messages AS (
    SELECT batch_id, kind, CASE
        WHEN items IS NULL THEN 'invalid'
        WHEN batch_id IN (
            SELECT batch_id FROM pairs
            WHERE item_type IS DISTINCT FROM 'OBJECT'
               OR record_id NOT SIMILAR TO {{guid}} OR status_id NOT SIMILAR TO {{guid}}
        ) THEN 'failed'
    END AS fault
    FROM parsed
),
acks AS (
    SELECT batch_id, pos, kind, record_id, status_id
    FROM pairs JOIN messages USING (batch_id) WHERE fault IS NULL
),
asked AS (FROM acks WHERE kind = 'question' AND record_id <> {{nil}}),
answers AS (
    FROM acks SEMI JOIN change_log USING (record_id) WHERE kind = 'answer' AND record_id <> {{nil}}
),
last_answers AS (
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, pos DESC) = 1
)
