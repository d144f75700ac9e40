WITH {{coded_tables}}, {{held_versions}}
SELECT company_id, table_id, row_key, record_id, origin_seq, payload, is_delete IS TRUE AS deleted,
    CASE
        WHEN code <> 5 THEN 'kept'
        WHEN bool_or(code <> 5) OVER business_row THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM versions
WHERE code IN (3, 5, 6)
WINDOW business_row AS (PARTITION BY company_id, table_id, row_key)
QUALIFY row_number() OVER (business_row ORDER BY origin_seq DESC, record_id DESC) = 1
