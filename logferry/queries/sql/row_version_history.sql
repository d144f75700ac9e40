WITH {{coded_tables}}, {{held_versions}},
counted AS (
    FROM versions
    QUALIFY record_id = max(record_id) OVER (PARTITION BY company_id, table_id, row_key, origin_seq)
)
SELECT company_id, table_id, row_key, row_number() OVER history AS version_no, record_id,
    origin_seq AS from_seq, lead(origin_seq) OVER history AS to_seq,
    CASE
        WHEN is_delete THEN 'delete'
        WHEN lag(is_delete, 1, true) OVER history THEN 'insert'
        WHEN payload IS NOT DISTINCT FROM lag(payload) OVER history THEN 'unchanged'
        ELSE 'update'
    END AS change_kind
FROM counted
WINDOW history AS (PARTITION BY company_id, table_id, row_key ORDER BY origin_seq)
