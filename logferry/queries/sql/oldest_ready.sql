WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT company_id, created_at, origin_seq, record_id FROM cut WHERE batch_no = 0
