WITH {{coded_tables}}, {{deliveries}}, {{outcomes}}
SELECT regexp_replace(md5(concat_ws('/', 'import run', batch_id, body_hash)), {{guid_layout}}) AS run_id,
    interface_id, branch_id, station_id, run_status_id,
    if(run_code = 0, message, NULL) AS error_message, 0::BIGINT AS created_by, {{now}} AS created_at
FROM outcomes JOIN body_hashes USING (batch_id) LEFT JOIN run_statuses ON code = run_code
WHERE run_code IS NOT NULL
