WITH {{coded_tables}}, {{deliveries}}
SELECT batch_id, pos,
    regexp_replace(md5(concat_ws('/', 'import', batch_id, body_hash, pos)), {{guid_layout}}) AS audit_id,
    regexp_replace(md5(concat_ws('/', 'import run', batch_id, body_hash)), {{guid_layout}}) AS run_id,
    record_id, (SELECT status_id FROM statuses WHERE code = 5) AS status_id,
    0::BIGINT AS created_by, {{now}} AS created_at
FROM kept JOIN body_hashes USING (batch_id)
