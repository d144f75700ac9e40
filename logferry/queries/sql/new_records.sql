WITH {{deliveries}}
SELECT record_id, batch_id, pos
FROM kept ANTI JOIN inbox USING (record_id)
WINDOW copies AS (PARTITION BY record_id ORDER BY batch_id, origin_seq NULLS FIRST, pos)
QUALIFY row_number() OVER copies = 1
