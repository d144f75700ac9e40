WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT record_id, if(next_code IS NULL, r.status_id, s.status_id) AS status_id
FROM change_log r
LEFT JOIN (SELECT record_id, next_code FROM claims WHERE batch_no = 0) USING (record_id)
LEFT JOIN statuses s ON s.code = next_code
