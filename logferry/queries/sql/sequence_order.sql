WITH {{coded_tables}}, {{fixed_limits}}, {{claims}}
SELECT company_id, (row_number() OVER (PARTITION BY company_id {{by_sequence}}) - 1)::INT AS pos,
    record_id, origin_seq
FROM cut WHERE batch_no = 0
