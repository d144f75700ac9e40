WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT record_id, company_id, batch_no, next_code, pos FROM claims
