WITH {{acks}}
SELECT record_id, status_id, batch_id FROM last_answers
