WITH {{coded_tables}}
SELECT * EXCLUDE (company_id, code, row_key) FROM logged WHERE code = 1
