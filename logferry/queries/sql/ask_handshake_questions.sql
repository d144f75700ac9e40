WITH {{coded_tables}}, {{fixed_limits}}, {{questions}}
SELECT company_id, pos, record_id, (SELECT status_id FROM statuses WHERE code = 5) AS status_id
FROM questions
