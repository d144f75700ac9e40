WITH RECURSIVE {{coded_tables}}, {{link_limits}}, {{questions}}
SELECT record_id, q.company_id, batch_size, {{answer}} AS status_id
FROM questions q LEFT JOIN held USING (record_id)
WHERE record_id <> {{nil}}
