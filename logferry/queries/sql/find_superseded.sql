WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT record_id, company_id, table_id, primary_key, origin_seq
FROM claims WHERE batch_no = 0 AND next_code = 6
