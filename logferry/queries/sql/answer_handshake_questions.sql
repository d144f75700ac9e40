WITH {{coded_tables}}, {{acks}}
SELECT asked.batch_id, pos, record_id, {{answer}} AS status_id
FROM asked LEFT JOIN held USING (record_id)
