WITH {{coded_tables}},
compared AS (
    SELECT record_id, 'differs' AS finding, concat_ws(',',
        if(s.origin_seq IS DISTINCT FROM r.origin_seq, 'origin_seq', NULL),
        if(coalesce(s.table_id, {{nil}}) <> coalesce(r.table_id, {{nil}}), 'table_id', NULL),
        if(s.primary_key IS DISTINCT FROM r.primary_key, 'primary_key', NULL),
        if(s.payload IS DISTINCT FROM r.payload, 'payload', NULL),
        if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
        if(coalesce(s.branch_id, {{nil}}) <> coalesce(r.branch_id, {{nil}}), 'branch_id', NULL),
        if(s.is_delete IS DISTINCT FROM r.is_delete, 'is_delete', NULL)
    ) AS differing, s.code AS sender_code, r.code AS receiver_code
    FROM logged s JOIN held r USING (record_id)
)
SELECT * FROM compared WHERE differing <> ''
UNION ALL
SELECT record_id, if(code = 9, 'unconfirmed', 'lost'), NULL, code, NULL
FROM logged ANTI JOIN held USING (record_id) WHERE code IN (2, 3, 5, 7, 8, 9)
UNION ALL
SELECT record_id, 'receiver_only', NULL, NULL, code FROM held ANTI JOIN logged USING (record_id)
