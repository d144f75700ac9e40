WITH RECURSIVE {{coded_tables}}, {{link_limits}}, {{claims}}
SELECT record_id, company_id, batch_size, next_code, pos FROM claims WHERE batch_no = 0
