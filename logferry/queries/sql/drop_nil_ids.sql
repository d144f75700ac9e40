WITH {{deliveries}}
SELECT batch_id, pos, record_id FROM kept
