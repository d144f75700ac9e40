WITH {{coded_tables}}
SELECT record_id, status_id, code AS status_code FROM logged
