WITH {{coded_tables}}, {{held_versions}}
SELECT company_id, table_id, row_key, record_id, origin_seq, payload
FROM versions
QUALIFY is_delete IS NOT TRUE AND row_number() OVER (
    PARTITION BY company_id, table_id, row_key ORDER BY origin_seq DESC, record_id DESC
) = 1
