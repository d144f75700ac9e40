WITH {{coded_tables}}, {{fixed_limits}}, {{claims}},
after_export AS (
    SELECT record_id, r.company_id, r.created_at, r.origin_seq,
        if(next_code IS NULL, r.code, written.code) AS code
    FROM logged r LEFT JOIN (FROM claims WHERE batch_no = 0) USING (record_id)
    LEFT JOIN statuses written ON written.code = next_code
),
receiver AS (
    SELECT record_id, code FROM held
    UNION ALL
    SELECT record_id, (SELECT code FROM statuses WHERE code = 5)
    FROM exported ANTI JOIN held USING (record_id) WHERE record_id <> {{nil}}
),
sender AS (
    SELECT record_id, code,
        code = 9 AND record_id <> {{nil}}
            AND row_number() OVER (PARTITION BY company_id, code {{by_age}}) <= 200
            AND company_id IS NOT NULL AS is_asked
    FROM after_export
)
SELECT record_id,
    CASE
        WHEN is_asked IS NOT TRUE THEN s.code
        WHEN r.record_id IS NULL THEN (SELECT code FROM statuses WHERE code = 5)
        WHEN r.code = 5 THEN (SELECT code FROM statuses WHERE code = 2)
        ELSE r.code
    END AS sender_code,
    r.code AS receiver_code,
    record_id IN (SELECT record_id FROM exported) AS shipped,
    r.record_id IS NOT NULL AS at_receiver
FROM sender s FULL JOIN receiver r USING (record_id)
